"""Statistics that compare each row with its peer group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev_samp

from rxsieve.functions.numeric import zscore
from rxsieve.operators.common.joins import join_lookup
from rxsieve.sources.folders import materialize


def with_peer_zscore(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    *,
    mean_as: str | None = None,
    is_large: bool = False
) -> DataFrame:
    """Add the sample z-score of ``value`` within each group of ``keys``, and the group mean if ``mean_as`` is set.

    The score is null for a null key or a single-row group. A join is used because a window would put a whole group in
    one task. With ``is_large``, the group statistics are materialized first so Spark can tell whether to broadcast them.
    """
    moments = avg(value).alias("_mean"), stddev_samp(value).alias("_deviation")
    group_stats = rows.dropna(subset=list(keys)).groupBy(*keys).agg(*moments)
    joined = join_lookup(
        rows, materialize(group_stats) if is_large else group_stats, keys
    )
    scored = joined.withColumn(
        output_col, zscore(value, col("_mean"), col("_deviation"))
    )
    return (scored.withColumnRenamed("_mean", mean_as) if mean_as else scored).drop(
        "_mean", "_deviation"
    )
