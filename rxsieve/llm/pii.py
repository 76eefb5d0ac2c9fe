"""Format-preserving pseudonymisation of PII, using only built-in Spark functions and no shuffle.

Candidates are matched by regex and validated with a checksum, range or calendar check. Each valid value is then
mapped to another valid value of the same format by a keyed permutation. A card number therefore stays a card number,
and equal values get the same pseudonym across documents and runs, regardless of punctuation.

Candidates may overlap. They are evaluated from left to right and only valid ones consume their characters, so a
false positive never hides a real value that starts inside it.
"""

import hashlib
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from rxsieve.llm.corpus import rewrite_texts, unique_column_name
from rxsieve.llm.date_pseudonyms import DATE_PATTERN, date_pseudonym
from rxsieve.llm.expressions import let, find_matches, replace_matches, scan_array
from rxsieve.llm.feistel import between, permute

# Min and max digits of a national phone number, by country code. Unlisted codes fall back to the E.164 limits.
PHONE_LENGTHS_BY_COUNTRY_CODE = {
    1: (10, 10),
    7: (10, 10),
    31: (9, 9),
    32: (8, 9),
    33: (9, 9),
    34: (9, 9),
    41: (9, 9),
    44: (9, 10),
    45: (8, 8),
    47: (8, 8),
    48: (9, 9),
    52: (10, 11),
    55: (10, 11),
    61: (9, 9),
    65: (8, 8),
    81: (9, 10),
    86: (10, 11),
    90: (10, 10),
    91: (10, 10),
}

# The key always carries this prefix in query plans, so that Spark's redaction regex can match it.
KEY_REDACTION_PREFIX = "pseudonym-key-"
REDACTION_CONF_KEY = "spark.sql.redaction.string.regex"

UNUSED_SSN_AREA = 666

# Inclusive ranges of digits or letters, given as first and last character. Characters are permuted within their range.
ALPHABETS = {
    "ascii": ("09", "AZ", "az"),
    "accented_latin": ("ÀÖ", "ØÞ", "àö", "øþ"),
    "greek": ("ΑΡ", "ΣΩ", "αρ", "σω"),
    "cyrillic": ("ЀЏ", "АЯ", "ая", "ѐџ"),
    "hebrew": ("\u05d0\u05ea",),
    "arabic": ("\u0621\u063a", "\u0641\u064a"),
    "devanagari": ("अह",),
    "thai": ("กฮ",),
    "kana": ("ぁゖ", "ァヺ"),
    "han": ("一龥",),
    "hangul": ("가힣",),
}
_ALPHABET_RANGES = [
    char_range for char_ranges in ALPHABETS.values() for char_range in char_ranges
]

# In South-East and East Asian scripts a value may directly adjoin other text, so their letters are matched separately.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿⺀-퟿豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"
_UNSPACED_LETTER_PATTERN = rf"[\p{{L}}&&[{_UNSPACED_SCRIPTS}]]"
_LETTER_PATTERN = rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]]"

# A match must not start or end inside a word or a longer number, such as a decimal or a version string.
_START_BOUNDARY = rf"(?<![{_LETTER_PATTERN}\d])(?<!\d\.)"
_END_BOUNDARY = rf"(?![{_LETTER_PATTERN}\d]|\.\d)"

# A dot after a TLD ends the sentence if a capitalised word follows or, for the listed TLDs, anything but a country code.
_LAST_LABEL_PATTERN = (
    r"[a-z]{2,24}\.\p{Lu}\p{Ll}|(?i:com|org|net|edu|gov)\.(?!\p{L}{2}(?!\p{L}))"
)
_DOMAIN_LABEL_PATTERN = r"[\p{L}\d-]{1,63}\."
_EMAIL_PATTERN = (
    rf"(?:[{_LETTER_PATTERN}\d._%+-]{{1,64}}+|(?<!{_UNSPACED_LETTER_PATTERN}){_UNSPACED_LETTER_PATTERN}{{1,64}}+)"
    rf"@{_DOMAIN_LABEL_PATTERN}(?:(?!{_LAST_LABEL_PATTERN}|{_LETTER_PATTERN}++{_UNSPACED_LETTER_PATTERN}){_DOMAIN_LABEL_PATTERN}){{0,7}}"
    rf"(?:{_LETTER_PATTERN}{{2,24}}|{_UNSPACED_LETTER_PATTERN}{{2,24}})"
)

_IBAN_PATTERN = r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"


def _extract_numbers(value: Column, pattern: str) -> Column:
    return find_matches(value, pattern).cast("array<int>")


def _digit_range(_value: Column, _index: Column) -> Column:
    return between(0, 9)


def _permute_characters(characters: Column, key: Column) -> Column:
    """Permute characters, preserving digit/letter class, alphabet and case. The permutation is case-insensitive."""

    def alphabet_range(code_point: Column, _index: Column) -> Column:
        range_starts, range_ends = (
            lit([ord(char_range[bound]) for char_range in _ALPHABET_RANGES])
            for bound in (0, 1)
        )
        range_index = size(
            F.filter(range_ends, lambda range_end: range_end < code_point)
        )
        return let(
            range_index, lambda index: between(range_starts[index], range_ends[index])
        )

    code_points = permute(
        transform(characters, lambda character: F.ascii(character)), alphabet_range, key
    )
    return transform(code_points, lambda code_point: format_string("%c", code_point))


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Permute the local part and each domain label independently, preserving the top-level domain."""
    char_pattern = (
        "[" + "".join(f"{first}-{last}" for first, last in _ALPHABET_RANGES) + "]"
    )
    part_pattern = r"^[^@]++|[^@.]++(?=\.)"

    def permute_part(part: Column, index: Column) -> Column:
        part_key = concat_ws("|", key, when(index == 0, "local").otherwise("domain"))
        return replace_matches(
            part,
            char_pattern,
            _permute_characters(find_matches(part, char_pattern), part_key),
        )

    return replace_matches(
        value, part_pattern, transform(find_matches(value, part_pattern), permute_part)
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _extract_leading_card(candidate: Column) -> Column:
    """Drop a short trailing group if the first four groups already pass the Luhn check."""
    four_groups = regexp_replace(candidate, r"[ -]\d{1,3}$", "")
    return when(
        _luhn_remainder(_extract_numbers(four_groups, r"\d")) == 0, four_groups
    ).otherwise(candidate)


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the check digit."""

    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, (10 - _luhn_remainder(array_append(payload, 0))) % 10
        )

    def replace_digits(digits: Column) -> Column:
        payload = concat(
            F.slice(digits, 1, 1),
            permute(F.slice(digits, 2, size(digits) - 2), _digit_range, key),
        )
        return when(
            _luhn_remainder(digits) == 0,
            replace_matches(value, r"\d", let(payload, append_check_digit)),
        )

    return let(_extract_numbers(value, r"\d"), replace_digits)


def _modulo_97(characters: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(characters, lit(0), update_remainder)


def _extract_leading_iban(candidate: Column) -> Column:
    """Return the longest whole-word prefix that is a valid IBAN, since the regex can also match a trailing BIC or EUR."""

    def is_valid(value: Column) -> Column:
        rotated = concat(substring(value, 5, F.length(value)), substring(value, 1, 4))
        return value.rlike(f"^{_IBAN_PATTERN}$") & (
            _modulo_97(find_matches(rotated, r"\w")) == 1
        )

    word_counts = sequence(size(split(candidate, " ")), lit(1))
    prefixes = transform(
        word_counts,
        lambda count: call_function("substring_index", candidate, lit(" "), count),
    )
    return get(F.filter(prefixes, is_valid), 0)


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    characters = find_matches(value, r"\w")
    country = F.slice(characters, 1, 2)
    account = F.slice(characters, 5, size(characters))

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - _modulo_97(concat(new_account, country, lit(["0", "0"])))
        return concat(
            country,
            find_matches(format_string("%02d", check_digits), r"\d"),
            new_account,
        )

    return replace_matches(
        value, r"\w", let(_permute_characters(account, key), build_iban)
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    """Permute an SSN, keeping the area, group and serial numbers within their issuable ranges."""
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    parts = array(when(area > UNUSED_SSN_AREA, area - 1).otherwise(area), group, serial)

    def format_ssn(new_parts: Column) -> Column:
        new_area = when(new_parts[0] >= UNUSED_SSN_AREA, new_parts[0] + 1).otherwise(
            new_parts[0]
        )
        return format_string("%03d-%02d-%04d", new_area, new_parts[1], new_parts[2])

    return let(
        permute(parts, lambda _, index: between(1, lit([898, 99, 9999])[index]), key),
        format_ssn,
    )


def _pseudonymise_north_american_phone(value: Column, key: Column) -> Column:
    """Permute the last ten digits, preserving the country code. Area and exchange codes still start with 2 to 9."""
    national_digit_pattern = r"\d(?=(?:\D*\d){0,9}$)"

    def allowed_range(_digit: Column, index: Column) -> Column:
        return between(when(index.isin(0, 3), 2).otherwise(0), 9)

    return replace_matches(
        value,
        national_digit_pattern,
        permute(_extract_numbers(value, national_digit_pattern), allowed_range, key),
    )


def _pseudonymise_international_phone(value: Column, key: Column) -> Column:
    """Permute a phone number, preserving up to two digits of the country code and any trunk prefix written as (0)."""
    digit_pattern = r"(?<!\+)(?<!\+[2-689])(?!(?<=\()0\))\d"
    return replace_matches(
        value,
        digit_pattern,
        permute(_extract_numbers(value, digit_pattern), _digit_range, key),
    )


def _pseudonymise_ip_address(value: Column, key: Column) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def octet_range(octet: Column, _index: Column) -> Column:
        return (
            when(octet < 10, between(0, 9))
            .when(octet < 100, between(10, 99))
            .otherwise(between(100, 255))
        )

    return replace_matches(
        value, r"\d+", permute(_extract_numbers(value, r"\d+"), octet_range, key)
    )


def _build_international_phone_pattern() -> str:
    """Build a regex allowing at most one separator or a bracket between digits, so matches stop at a sentence end."""
    digit = r"(?:(?:[ .-]?\(|\)[ .-]?|[ .-])?\d)"
    country_patterns = [
        rf"{code}(?: ?\(0(?=\)))?+{digit}{{{min_digits},{max_digits}}}"
        for code, (min_digits, max_digits) in PHONE_LENGTHS_BY_COUNTRY_CODE.items()
    ]
    fallback_pattern = (
        rf"(?!{'|'.join(map(str, PHONE_LENGTHS_BY_COUNTRY_CODE))})[1-9]{digit}{{7,14}}"
    )
    return rf"\+(?:{'|'.join([*country_patterns, fallback_pattern])})(?![/-]\d){_END_BOUNDARY}"


class PiiKind(NamedTuple):
    """A PII type: its candidate regex, keyed pseudonym function, and extractor for a candidate's leading value.

    For an invalid candidate, either ``value_in`` or ``pseudonym`` evaluates to null.
    """

    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    value_in: Callable[[Column], Column] = lambda candidate: candidate


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Order matters: if two kinds match at the same position, the earlier entry takes precedence.
PII_KINDS = {
    "email": PiiKind(_EMAIL_PATTERN, _pseudonymise_email),
    "iban": PiiKind(
        _IBAN_PATTERN + _END_BOUNDARY, _pseudonymise_iban, _extract_leading_iban
    ),
    "card": PiiKind(
        r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|[ -]\d{6}[ -]\d{4,5})"
        + _END_BOUNDARY,
        _pseudonymise_card,
        _extract_leading_card,
    ),
    "ssn": PiiKind(
        r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}" + _END_BOUNDARY,
        _pseudonymise_ssn,
    ),
    "phone": PiiKind(
        r"(?:\+1[2-9]\d\d[2-9]\d{6}|(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4})"
        + _END_BOUNDARY,
        _pseudonymise_north_american_phone,
    ),
    "international_phone": PiiKind(
        _build_international_phone_pattern(), _pseudonymise_international_phone
    ),
    "ip_address": PiiKind(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}" + _END_BOUNDARY,
        _pseudonymise_ip_address,
    ),
    "date": PiiKind(DATE_PATTERN, date_pseudonym),
}


def _segment_struct(text: Column, candidate: Column) -> Column:
    return struct(text.alias("text"), candidate.alias("candidate"))


def _replacement_struct(text: Column, kind: Column, overhang: Column) -> Column:
    return struct(text.alias("text"), kind.alias("kind"), overhang.alias("overhang"))


def pseudonymise_text(
    text: Column,
    key: Column,
    kinds: Collection[str] = tuple(PII_KINDS),
    day_first: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` (null if nothing was replaced) and the replaced ``kinds``, in order."""
    if not kinds or not PII_KINDS.keys() >= set(kinds):
        raise ValueError(f"choose one or more kinds of {list(PII_KINDS)}")
    date_kind = PII_KINDS["date"]._replace(
        pseudonym=partial(date_pseudonym, day_first=day_first)
    )
    selected_kinds = {
        name: kind
        for name, kind in (PII_KINDS | {"date": date_kind}).items()
        if name in kinds
    }
    candidate_lookahead = (
        _START_BOUNDARY
        + "(?=("
        + "|".join(kind.pattern for kind in selected_kinds.values())
        + "))"
    )

    def match_candidate(candidate: Column) -> Column:
        """Return the ``kind``, ``length`` and ``pseudonym`` of the candidate's leading value, or null if it is invalid."""

        def match_kind(name: str, kind: PiiKind) -> Column:
            def build_match(value: Column) -> Column:
                fields = lit(name).alias("kind"), F.length(value).alias("length")
                pseudonym = when(
                    value.isNotNull(),
                    kind.pseudonym(value, concat_ws("|", key, lit(name))),
                )
                return let(
                    pseudonym,
                    lambda new_value: when(
                        new_value.isNotNull(),
                        struct(*fields, new_value.alias("pseudonym")),
                    ),
                )

            return when(
                candidate.rlike(f"^(?:{kind.pattern})$"),
                let(kind.value_in(candidate), build_match),
            )

        return coalesce(
            *(match_kind(name, kind) for name, kind in selected_kinds.items())
        )

    def rewrite_segment(previous: Column, segment: Column) -> Column:
        """Rewrite the text between two candidate starts. ``overhang`` counts a value's characters in later segments."""

        def apply_match(match: Column) -> Column:
            consumed = coalesce(match["length"], previous["overhang"])
            length = F.length(segment["text"])
            new_text = concat_ws(
                "", match["pseudonym"], substring(segment["text"], consumed + 1, length)
            )
            return _replacement_struct(
                new_text, match["kind"], greatest(consumed - length, lit(0))
            )

        return let(
            when(previous["overhang"] == 0, match_candidate(segment["candidate"])),
            apply_match,
        )

    def rewrite_segments(candidates: Column) -> Column:
        def scan_parts(parts: Column) -> Column:
            head = _replacement_struct(
                substr(parts[0], lit(2)), lit(None).cast("string"), lit(0)
            )
            segments = zip_with(
                F.slice(parts, 2, size(candidates)), candidates, _segment_struct
            )
            return let(
                segments,
                lambda bound_segments: scan_array(
                    bound_segments, head, rewrite_segment
                ),
            )

        # Prepend a newline so that the split yields a leading part even if the text starts with a candidate.
        parts = split(concat(lit("\n"), text), candidate_lookahead)
        return when(size(candidates) > 0, let(parts, scan_parts)).otherwise(array())

    def build_result(segments: Column) -> Column:
        replaced_kinds = array_compact(segments["kind"])
        new_text = when(size(replaced_kinds) > 0, array_join(segments["text"], ""))
        return struct(new_text.alias("text"), replaced_kinds.alias("kinds"))

    candidates = when(
        text.rlike(r"[\d@]"), regexp_extract_all(text, lit(candidate_lookahead), 1)
    )
    return let(let(candidates, rewrite_segments), build_result)


def _redacted_key_literal(spark: SparkSession, secret: str) -> Column:
    """Derive a key literal from ``secret`` and configure the session to redact it from displayed and logged plans."""
    pattern = f"{KEY_REDACTION_PREFIX}[0-9a-f]+"
    existing_pattern = spark.conf.get(REDACTION_CONF_KEY)
    if pattern not in (existing_pattern or ""):
        spark.conf.set(
            REDACTION_CONF_KEY,
            f"(?:{existing_pattern})|{pattern}" if existing_pattern else pattern,
        )
    return lit(KEY_REDACTION_PREFIX + hashlib.sha256(secret.encode()).hexdigest())


def pseudonymise(
    documents_df: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_KINDS),
    report: str | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Replace valid values of ``kinds`` in every row, optionally adding the ``pseudonymise_text`` result as ``report``.

    An ambiguous date such as 04/06/2020 is treated as 6 April, or as 4 June if ``day_first`` is set.
    Rows are processed independently of their id and length, so duplicates are preserved and empty input gives empty
    output. Texts without valid values, including null and empty ones, are unchanged, as are all other columns.
    Anyone with ``key`` can reverse the pseudonyms. The session is configured to redact it from query plans.
    """
    if not key:
        raise ValueError("the key must not be empty")
    result_col = unique_column_name(documents_df, "finding")
    redacted_key = _redacted_key_literal(documents_df.sparkSession, key)
    annotated_df = documents_df.withColumn(
        result_col, pseudonymise_text(col("text"), redacted_key, kinds, day_first)
    )
    return rewrite_texts(
        annotated_df, result_col, lambda result: result["text"], report
    )
