"""Tests for claim feed parsing. All lines are synthetic, and most are deliberately malformed."""

from rxsieve.sources.feed import HEADER, parse_feed
from rxsieve.sources.schemas import CLAIMS
from tests.building import make_claim, csv_line, make_feed_row, make_df

VALID_LINE = csv_line(make_claim("C1"))


def make_claim_line(**overrides):
    return csv_line(make_claim("C1", **overrides))


def with_raw_description(text):
    return make_claim_line(diagnosis_desc="@").replace("@", text)


LINES_BY_OUTCOME = {
    "blank": [None, ""],
    "header": [HEADER, "claim_id,", 'claim_id,"'],
    "bad_shape": [
        " ",
        "claim_id",
        VALID_LINE + ",",
        VALID_LINE.rpartition(",")[0],
        *map(
            with_raw_description,
            [
                '"open',
                'str"ay',
                '"closed" early',
                ' "late"',
                '"a"b"',
                '"a\\"b"',
                '"""',
                "a,b",
            ],
        ),
        with_raw_description('"' + 'x""' * 50_000),
    ],
    "missing_value": [
        "," * 26,
        make_claim_line(ndc=None),
        make_claim_line(quantity="many", is_brand=None),
        VALID_LINE.replace("C1", '""', 1),
    ],
    "bad_value": [
        *(make_claim_line(service_date=text) for text in ["2025-02-29", "0000-01-01"]),
        *(
            make_claim_line(service_date=text)
            for text in ["2025-1-06", "2025-01-06 ", "2025-01-06T00"]
        ),
        *(
            make_claim_line(quantity=text)
            for text in ["1.0", "+1", " 1", "1\n", "1234567890", "-", "١"]
        ),
        *(
            make_claim_line(copay=text)
            for text in ["1e3", ".5", "5.", "NaN", "1,5", "1d"]
        ),
        *(make_claim_line(prior_auth_flag=text) for text in ["true", "1", "TRUE"]),
    ],
}


def parse_lines(spark, lines):
    feed = make_df(
        spark,
        "claim_feed",
        [make_feed_row(line_id, text) for line_id, text in enumerate(lines)],
    )
    return (
        parse_feed(feed).orderBy("line_id").select("outcome", *CLAIMS.names).collect()
    )


def test_invalid_lines_get_first_matching_outcome_and_null_fields(spark):
    expected = [
        (text, outcome) for outcome, texts in LINES_BY_OUTCOME.items() for text in texts
    ]
    parsed = parse_lines(spark, [text for text, _ in expected])
    assert [
        (text, row.outcome) for (text, _), row in zip(expected, parsed, strict=True)
    ] == expected
    assert {value for row in parsed for value in row[1:]} == {None}


def test_valid_claims_round_trip_through_csv(spark):
    texts = [
        " padded ",
        '"',
        '""',
        'a,"b",',
        "back\\",
        "two\r\nlines",
        "é𝄞",
        '"x",' * 30_000,
    ]
    claims = [
        make_claim(text, diagnosis_desc=text, anomaly_type=text) for text in texts
    ]
    claims += [
        make_claim(
            "C2",
            -312,
            quantity=-999_999_999,
            copay=None,
            prior_auth_flag=None,
            anomaly_type=None,
        )
    ]
    all_quoted = ",".join(f'"{field}"' for field in csv_line(claims[-1]).split(","))
    parsed = parse_lines(spark, [*map(csv_line, claims), all_quoted])
    assert [row.asDict() for row in parsed] == [
        {"outcome": "ok"} | row for row in [*claims, claims[-1]]
    ]
