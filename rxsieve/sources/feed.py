"""Claim feed parsing. Every line is assigned an outcome, so a malformed line never fails a job.

Spark's CSV reader accepts stray quotes and loosely formatted numbers, which the feed must reject, so lines
are validated against regexes built from the claims schema. Possessive quantifiers keep matching linear in
time and avoid stack overflows on lines of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructField

from rxsieve.sources.schemas import (
    BOOLEAN,
    CLAIMS,
    DATE,
    DOUBLE,
    INT,
    OPTIONAL_CLAIM_COLUMNS,
    TEXT,
)
from rxsieve.sources.tables import repartition_to_cores

HEADER = ",".join(CLAIMS.names)
QUARANTINE_COLUMNS = ["line_id", "file_name", "received_at", "raw_line", "outcome"]

# Accepted format for each data type. Dates must also be valid calendar dates.
_TYPE_PATTERNS = {
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    INT: r"-?[0-9]{1,9}+",
    DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?+",
    BOOLEAN: r"(?:True|False)",
}

_NON_EMPTY_FIELD_PATTERN = r'[^",]++|"(?:[^"]++|"")++"'
_EMPTY_FIELD_PATTERN = r'""|'

# In a well-formed line with a trailing comma appended, group 2 captures each field without its enclosing quotes.
_FIELD_CONTENT_PATTERN = r'\G("?+)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'


def _build_line_pattern(build_field_pattern: Callable[[StructField], str]) -> str:
    """Build the regex for a full line, where group n captures the nth field."""
    return (
        r"\A"
        + ",".join(f"((?>{build_field_pattern(column)}))" for column in CLAIMS)
        + r"\z"
    )


def _allow_empty_if_optional(column: StructField, pattern: str) -> str:
    return (
        f"{pattern}|{_EMPTY_FIELD_PATTERN}"
        if column.name in OPTIONAL_CLAIM_COLUMNS
        else pattern
    )


def _build_typed_field_pattern(column: StructField) -> str:
    pattern = _TYPE_PATTERNS.get(column.dataType)
    return _allow_empty_if_optional(
        column, f'{pattern}|"{pattern}"' if pattern else _NON_EMPTY_FIELD_PATTERN
    )


_WELL_FORMED_LINE_PATTERN = _build_line_pattern(
    lambda column: f"{_NON_EMPTY_FIELD_PATTERN}|{_EMPTY_FIELD_PATTERN}"
)
_COMPLETE_LINE_PATTERN = _build_line_pattern(
    lambda column: _allow_empty_if_optional(column, _NON_EMPTY_FIELD_PATTERN)
)
_VALID_LINE_PATTERN = _build_line_pattern(_build_typed_field_pattern)


def _classify_line(line: Column) -> Column:
    """Return the line's outcome. Valid lines are matched once; only invalid ones are rechecked to find the reason."""
    service_date_text = regexp_extract(
        line, _VALID_LINE_PATTERN, CLAIMS.names.index("service_date") + 1
    )
    return (
        when(line.isNull() | (line == ""), "blank")
        .when(line.startswith("claim_id,"), "header")
        .when(btrim(service_date_text, lit('"')).try_cast(DATE).isNotNull(), "ok")
        .when(~line.rlike(_WELL_FORMED_LINE_PATTERN), "bad_shape")
        .when(~line.rlike(_COMPLETE_LINE_PATTERN), "missing_value")
        .otherwise("bad_value")
    )


def _fields(line: Column) -> Column:
    """Split a well-formed line into fields, leaving embedded quotes escaped (doubled)."""
    unquoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 2
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _parse_field(text: Column, column: StructField) -> Column:
    if column.dataType == TEXT:
        return when(text != "", replace(text, lit('""'), lit('"')))
    return text.try_cast(column.dataType)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``outcome`` and the typed claim columns, which are null unless the outcome is 'ok'.

    The other outcomes are, in order of precedence: blank, header, bad_shape, missing_value and bad_value.
    """
    line = col("raw_line")
    claim_columns = (
        _parse_field(get("_fields", index), column).alias(column.name)
        for index, column in enumerate(CLAIMS)
    )
    return (
        repartition_to_cores(feed, "line_id")
        .withColumn("outcome", _classify_line(line))
        .withColumn("_fields", when(col("outcome") == "ok", _fields(line)))
        .select(*feed.columns, "outcome", *claim_columns)
    )


def get_accepted_claims(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as claims, each with its ``source_line_id``."""
    return parsed.filter(col("outcome") == "ok").select(
        *CLAIMS.names, col("line_id").alias("source_line_id")
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that are neither valid claims nor headers."""
    return parsed.filter(~col("outcome").isin("ok", "header")).select(
        QUARANTINE_COLUMNS
    )


def find_unexpected_headers(parsed: DataFrame) -> DataFrame:
    """Find headers that do not exactly match the claim columns, as their files may have a different schema."""
    return parsed.filter(
        (col("outcome") == "header") & (col("raw_line") != HEADER)
    ).select(QUARANTINE_COLUMNS)
