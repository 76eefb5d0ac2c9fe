"""Binary search for a column's value in a sorted array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from rxsieve.functions.arrays import with_pushdown_barrier


def with_bucket_index(
    rows: DataFrame,
    boundaries: Column,
    value: str,
    max_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Add the number of ``boundaries`` below ``value``. The array must be ascending, with at most ``max_boundaries`` items.

    Each binary search step is a separate projection. Unlike a lambda over the array, this supports whole-stage codegen.
    """
    index = col(output_col)
    indexed = rows.withColumn(output_col, lit(0))
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        should_advance = get(boundaries, index + (step - 1)) < col(value)
        indexed = indexed.withColumn(
            output_col, when(should_advance, index + step).otherwise(index)
        )
    return indexed.withColumn(output_col, with_pushdown_barrier(index))


def with_fractional_bucket_index(
    rows: DataFrame,
    boundaries: Column,
    value: str,
    max_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Like ``with_bucket_index``, but add 0.5 if the value equals a boundary, so that it gets its own bucket."""
    is_on_boundary = get(boundaries, col(output_col)) == col(value)
    offset = when(is_on_boundary, 0.5).otherwise(0.0)
    return with_bucket_index(
        rows, boundaries, value, max_boundaries, output_col
    ).withColumn(output_col, col(output_col) + offset)
