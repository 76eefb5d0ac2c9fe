"""Tests that pseudonyms are format-preserving, valid, consistent and collision-free.

All addresses, numbers, dates and keys in this module are synthetic.
"""

import ipaddress
import re
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from rxsieve.llm import feistel, pii, queries
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    find_plan_nodes,
    make_random_text,
    read_sample_rows,
    collect_texts,
)
from tests.llm.plain_pseudonyms import ALL_DAYS, REFERENCE_RULES, derive_key, other_days

KEY = "made-up key"


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def make_date_validator(date_format):
    return lambda value: 1900 <= datetime.strptime(value, date_format).year <= 2099


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


VALID_PII = {
    "Ada.Made-up7@mail.example.com": ("email", re.compile(r".*\.com").fullmatch),
    "4111111111111111": ("card", passes_luhn),
    "5500-0000-0000-0004": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89370400440532013000": ("iban", is_iban),
    "GB82 WEST 1234 5698 7654 32": ("iban", is_iban),
    "123-45-6789": (
        "ssn",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    "+1 (212) 555-0134": ("phone", re.compile(r"\+1 \([2-9]\d\d\) [2-9].*").fullmatch),
    "212.555.0134": ("phone", re.compile(r"[2-9]\d\d\.[2-9].*").fullmatch),
    "+44 20 7946 0958": ("international_phone", re.compile(r"\+44 .*").fullmatch),
    "203.0.113.45": ("ip_address", ipaddress.ip_address),
    "1984-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "31.12.1999": ("date", make_date_validator("%d.%m.%Y")),
    "07/04/2031": ("date", make_date_validator("%m/%d/%Y")),
    "25/12/2020": ("date", make_date_validator("%d/%m/%Y")),
}

PII_NEAR_MISSES = (
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "123-00-4567",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "2023-02-29",
        "1066-10-14",
        "13/13/2020",
        "0.4111111111111111",
        "ab4111111111111111",
        "(123) 456-7890",
    ),
    *("version 4.0.", "name@host", "+1 apple", "1234567890"),
)


def run_pii_replacement(spark, texts, key=KEY, **options):
    """Return the pseudonymised text and the replaced PII kinds for each input text."""
    result_df = pii.pseudonymise(
        make_documents_df(spark, enumerate(texts)), key, report="pii", **options
    )
    return [
        (text, kinds)
        for _, text, kinds in sorted(
            result_df.select("doc_id", "text", "pii.kinds").collect()
        )
    ]


def test_replaces_pii_with_valid_pseudonyms_and_ignores_near_misses(spark):
    values = [*VALID_PII, *PII_NEAR_MISSES]
    results = dict(
        zip(
            values,
            run_pii_replacement(spark, [f"É see {value}. Next" for value in values]),
            strict=True,
        )
    )
    for value, (kind, is_valid) in VALID_PII.items():
        pseudonym = results[value][0].removeprefix("É see ").removesuffix(". Next")
        assert results[value][1] == [kind]
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        ), pseudonym
    assert [results[value] for value in PII_NEAR_MISSES] == [
        (f"É see {value}. Next", []) for value in PII_NEAR_MISSES
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    format_variants = [
        "4111111111111111|+1 (212) 555-0134|ada@example.org|2001-03-09",
        "4111 1111 1111 1111|+12125550134|ADA@Example.org|March 9, 2001",
    ]
    first, second = (
        text.split("|") for text, _ in run_pii_replacement(spark, format_variants)
    )
    assert [re.sub(r"\W", "", value).lower() for value in first[:3]] == [
        re.sub(r"\W", "", value).lower() for value in second[:3]
    ]
    assert datetime.strptime(first[3], "%Y-%m-%d") == datetime.strptime(
        second[3], "%B %d, %Y"
    )
    ((other_key_text, _),) = run_pii_replacement(
        spark, format_variants[:1], key="another made-up key"
    )
    assert not set(first) & set(other_key_text.split("|"))


def test_adjacent_values_are_replaced_independently(spark):
    *standalone_results, (combined_text, kinds) = run_pii_replacement(
        spark, [*VALID_PII, " ".join(VALID_PII)]
    )
    assert combined_text == " ".join(text for text, _ in standalone_results)
    assert kinds == [kind for kind, _ in VALID_PII.values()]


def test_detects_valid_value_overlapping_a_near_miss(spark):
    cases = [
        ("in 2024 {} was", "4111 1111 1111 1111"),
        ("AB12 TEST {}", "4111 1111 1111 1111"),
        ("😀 ref 2345 6789 2345 {}", "2024-03-01"),
        ("{} BIC MADEUPXX", "ES91 2100 0418 4502 0005 1332"),
        ("pay {} EUR 20", "BE68539007547034"),
    ]
    results = run_pii_replacement(
        spark,
        [text for template, value in cases for text in (value, template.format(value))],
    )
    for (template, value), (pseudonym, kinds), in_context in zip(
        cases, results[::2], results[1::2], strict=True
    ):
        assert pseudonym != value and len(kinds) == 1
        assert in_context == (template.format(pseudonym), kinds)


def test_skips_candidate_starting_inside_a_replaced_value(spark):
    # Any four consecutive digit groups across these two cards also pass the Luhn check.
    values = [
        "BE68 5390 0754 7034",
        "4242 4242 4242 4242",
        "4242 4242 4242 4242",
        "2024-03-01",
    ]
    *standalone_results, (combined_text, kinds) = run_pii_replacement(
        spark, [*values, " ".join(values * 100)]
    )
    assert combined_text == " ".join([text for text, _ in standalone_results] * 100)
    assert kinds == ["iban", "card", "card", "date"] * 100


def test_non_ascii_email_pseudonyms_preserve_script(spark):
    expected_patterns = {
        "выдумка@пример.рф": r"[а-я]{7}@[а-я]{6}\.рф",
        "ВЫДУМКА@ПРИМЕР.РФ": r"[А-Я]{7}@[А-Я]{6}\.РФ",
        "虚构@例子.中国": r"[一-龥]{2}@[一-龥]{2}\.中国",
        "inventé.7@example.org": r"[a-z]{6}[à-ö]\.\d@[a-z]{7}\.org",
    }
    texts = [text for text, _ in run_pii_replacement(spark, expected_patterns)]
    assert all(map(re.fullmatch, expected_patterns.values(), texts))
    assert not set("@".join(expected_patterns).split("@")) & set(
        "@".join(texts).split("@")
    )
    assert texts[0] == texts[1].lower()


def test_feistel_network_is_bijective_on_mixed_ranges(spark):
    id_col = col("id")
    values = array(id_col % 7 + 3, floor(id_col / 7) % 10, floor(id_col / 70) + 100)
    ranges = array(
        feistel.between(3, 9), feistel.between(0, 9), feistel.between(100, 112)
    )
    permuted_values = feistel.permute(values, lambda _, index: ranges[index], lit(KEY))
    pairs = spark.range(7 * 10 * 13).select(values, permuted_values).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        value for value, _ in pairs
    )
    assert sum(value == permuted for value, permuted in pairs) < 10


def test_date_pseudonyms_do_not_collide(spark):
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(1000), *range(72_049, 73_049))
    ]
    ((text, kinds),) = run_pii_replacement(spark, [" ".join(map(str, days))])
    pseudonyms = set(map(date.fromisoformat, text.split()))
    assert len(pseudonyms) == len(kinds) == len(days)
    assert days[0] <= min(pseudonyms) and max(pseudonyms) <= days[-1]


DATE_FORMATS = (
    *(
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%-d.%-m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%-m/%-d/%Y",
        "%-d/%-m/%Y",
    ),
    *(
        "%m-%d-%Y",
        "%d-%m-%Y",
        "%B %-d, %Y",
        "%B %d, %Y",
        "%b %-d, %Y",
        "%-d %B %Y",
        "%d %B %Y",
        "%d %b %Y",
    ),
)


@pytest.mark.parametrize("day_first", [False, True])
def test_all_date_formats_use_the_same_permutation(spark, day_first):
    def parse_date(text):
        numeric_formats = (
            ["%d %m %Y", "%m %d %Y"]
            if day_first or "." in text
            else ["%m %d %Y", "%d %m %Y"]
        )
        for date_format in (
            "%Y %m %d",
            *numeric_formats,
            "%B %d %Y",
            "%b %d %Y",
            "%d %B %Y",
            "%d %b %Y",
        ):
            with suppress(ValueError):
                return datetime.strptime(
                    " ".join(re.findall(r"\w+", text)), date_format
                ).date()

    permutation = other_days(derive_key(KEY, "date"))
    assert sorted(permutation.values()) == ALL_DAYS
    assert all(
        (day.day <= 12) == (permuted.day <= 12) for day, permuted in permutation.items()
    )

    days = [
        *ALL_DAYS[::397],
        ALL_DAYS[-1],
        date(2020, 6, 4),
        date(2023, 12, 27),
        date(2000, 2, 29),
    ]
    values = [
        [day.strftime(date_format) for day in days] for date_format in DATE_FORMATS
    ]
    for date_format, originals, (text, _) in zip(
        DATE_FORMATS,
        values,
        run_pii_replacement(spark, map("|".join, values), day_first=day_first),
    ):
        assert [parse_date(pseudonym) for pseudonym in text.split("|")] == [
            permutation[parse_date(value)] for value in originals
        ]
        assert "%b" in date_format or all(
            map(make_date_validator(date_format.replace("%-", "%")), text.split("|"))
        )


def test_pseudonyms_match_reference(spark):
    kind_by_value = {
        value: kind for value, (kind, _) in VALID_PII.items() if kind in REFERENCE_RULES
    }
    expected = [
        (REFERENCE_RULES[kind](value, derive_key(KEY, kind)), [kind])
        for value, kind in kind_by_value.items()
    ]
    assert run_pii_replacement(spark, kind_by_value) == expected


def test_detects_value_boundaries_at_sentence_end_and_in_unspaced_text(spark):
    templates_by_value = {
        "+44 20 7946 0958": ["{}. 3 more", "{} 3 more", "({}) 3", "电话{}です"],
        "+49 30 901820": ["{}. 3 more"],
        "ada@example.com": ["{}.Next", "{}.next one", "邮箱{}请.ok"],
        "ada@example.co.uk": ["{}.Next"],
        "4111111111111111": ["卡号{}请"],
        "4111 1111 1111 1111": ["{} 123"],
        "203.0.113.45": ["IP是{}。", "アドレスは{}です"],
        "09-03-2001": ["生于{}年"],
    }
    cases = [
        (value, template)
        for value, templates in templates_by_value.items()
        for template in templates
    ]
    results = run_pii_replacement(
        spark,
        [text for value, template in cases for text in (value, template.format(value))],
    )
    for (value, template), (pseudonym, kinds), in_context in zip(
        cases, results[::2], results[1::2], strict=True
    ):
        assert pseudonym != value and in_context == (template.format(pseudonym), kinds)


def test_pseudonyms_are_consistent_for_long_cards_trunk_prefixes_and_domains(spark):
    format_variants = [
        "6011 0000 0000 0000 001|+44 (0)20 7946 0958|+7 495 555-01-34",
        "6011000000000000001|+442079460958|+74955550134",
    ]
    (formatted, kinds), (compact, _), (ada, _), (bob, _) = run_pii_replacement(
        spark, [*format_variants, "ada@example.org", "bob@example.org"]
    )
    assert re.sub(r"\(0\)|[ -]", "", formatted) == compact and kinds == [
        "card",
        "international_phone",
        "international_phone",
    ]
    assert ada[3:] == bob[3:] != "@example.org"


def test_key_is_redacted_from_query_plan(spark, capsys):
    pii.pseudonymise(
        spark.range(1).select(col("id").cast("string").alias("text")), KEY
    ).explain("extended")
    plan = capsys.readouterr().out
    assert (
        "redacted" in plan
        and KEY not in plan
        and derive_key(KEY, "")[-20:-1] not in plan
    )


def test_replaces_only_selected_kinds(spark):
    ((text, kinds),) = run_pii_replacement(
        spark, ["2001-03-09 203.0.113.45"], kinds=["ip_address"]
    )
    assert text.startswith("2001-03-09 ") and kinds == ["ip_address"]
    with pytest.raises(ValueError, match="kinds"):
        run_pii_replacement(spark, [""], kinds=["shoe_size"])


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark):
    long_text = make_random_text(1, 100_000)
    result_df = pii.pseudonymise(
        make_documents_df(
            spark, [*make_edge_case_rows(), (99, f"{long_text} 203.0.113.45")]
        ),
        KEY,
    )
    assert find_plan_nodes(result_df, "Python|Arrow|Pandas|Exchange") == []
    ((address, _),) = run_pii_replacement(spark, ["203.0.113.45"])
    assert collect_texts(result_df) == sort_rows(
        [*make_edge_case_rows(), (99, f"{long_text} {address}")]
    )
    assert run_pii_replacement(spark, []) == []


def test_job_replaces_all_pii_and_preserves_other_text(spark, larger_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    results = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(spark, larger_dir).collect()
    }
    for doc_id, text in read_sample_rows(larger_dir):
        card_candidates = re.findall(r"\b\d{16}\b", text)
        invalid_cards = [
            number
            for number in card_candidates
            if number[0] in "01" or not passes_luhn(number)
        ]
        pii_values = [
            value for value in pii_pattern.findall(text) if value not in invalid_cards
        ]
        assert all(number in results[doc_id].text for number in invalid_cards)
        assert results[doc_id].n_replaced == len(pii_values)
        assert not any(value in results[doc_id].text for value in pii_values)
        assert pii_pattern.sub("", results[doc_id].text) == pii_pattern.sub("", text)
        for value, kind in zip(pii_values, results[doc_id].kinds, strict=True):
            assert (
                REFERENCE_RULES[kind](value, derive_key(queries.DEMO_SECRET, kind))
                in results[doc_id].text
            )
    assert sum(row.n_replaced for row in results.values()) > 20
