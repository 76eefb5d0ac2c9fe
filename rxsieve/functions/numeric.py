"""Flags, ratios, monetary sums and z-scores that handle nulls and division by zero."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    rint,
    try_divide,
    when,
)

# A standard deviation this small relative to the mean is treated as floating-point noise among equal values.
RELATIVE_TOLERANCE = 1e-13


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def divide_if_positive(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return the quotient where the denominator is non-null and positive, otherwise ``default``."""
    divisor = as_column(denominator)
    return when(divisor > 0, try_divide(numerator, divisor)).otherwise(default)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that match the condition, or 0 if there are no rows."""
    return safe_divide(count_if(condition), count("*"))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even at ``decimals`` places, avoiding the per-row BigDecimal of Spark's rounding functions."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate function: sum monetary amounts independently of row order and partitioning.

    Whole cents add up exactly in floating point. Sub-cent remainders are summed separately.
    """
    value = as_column(amount)
    cents = rint(value * 100)
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(value - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return coalesce(cents_sum / 100 + remainder_sum, lit(0.0))


def is_constant(mean: Column, stddev: Column) -> Column:
    """Return whether values with this mean and standard deviation are all equal, within tolerance."""
    return stddev <= F.abs(mean) * RELATIVE_TOLERANCE


def zscore(value: Column | str, mean: Column, stddev: Column) -> Column:
    """Return the z-score of ``value``: 0 if all values are equal, null if ``stddev`` is null."""
    return when(is_constant(mean, stddev), 0.0).otherwise(
        try_divide(as_column(value) - mean, stddev)
    )


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))
