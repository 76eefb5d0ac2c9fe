"""Common report format for quality checks. Failures are returned as rows, never raised, so every check runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from rxsieve.functions.arrays import explode_variants
from rxsieve.operators.common.joins import union_all


def count_violations(constraint: Column) -> Column:
    """Return an aggregate that counts rows where ``constraint`` is false or null."""
    return count("*") - count_if(constraint)


def compute_check_metrics(
    df: DataFrame, value_column: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute all aggregates in one pass over ``df``, returning a row for each with ``check_name`` and ``value_column``."""
    return df.agg(
        explode_variants(
            "check_name",
            {name: {value_column: value} for name, value in aggregates.items()},
        )
    )


def combine_check_results(*reports: DataFrame) -> DataFrame:
    """Union the reports and mark checks with zero ``violations`` as ``passed``."""
    return union_all(*reports).withColumn("passed", col("violations") == 0)
