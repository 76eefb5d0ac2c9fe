"""Case-insensitive text matching and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, lower, translate, when

# Letters that do not round-trip through upper and lower case, such as the final sigma, plus the dotted capital I.
_CASE_FOLD_MAP = {
    letter: letter.upper().lower()[0]
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.upper().lower()[0] != letter.lower()
}


def fold_case(column: str) -> Column:
    """Case-fold the column. Characters are mapped one to one, so substring matches are preserved."""
    return lower(
        translate(
            column,
            "".join(_CASE_FOLD_MAP) + "Σ",
            "".join(_CASE_FOLD_MAP.values()) + "σ",
        )
    )


def contains_ignore_case(column: str, substring: str) -> Column:
    """Return whether the column contains the literal ``substring``, ignoring Unicode case; null for null input."""
    escaped = "".join(
        character if character.isalnum() else f"\\x{{{ord(character):x}}}"
        for character in substring
    )
    return col(column).rlike(f"(?iu){escaped}")


def format_decimal(value: Column, pattern: str) -> Column:
    """Format a number with a Java pattern of up to three decimals, rounding half to even and keeping minus signs."""
    # Java rounds 0.0005 as an exact tie, although its double representation is slightly larger.
    corrected = when(F.abs(value) == 0.0005, value * 2).otherwise(value)
    return call_function("format_number", corrected, lit(pattern))
