"""Ranks, percentiles, quantiles and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from rxsieve.functions.arrays import double_array
from rxsieve.functions.numeric import as_column
from rxsieve.operators.common.joins import join_lookup, union_all
from rxsieve.operators.common.ordered import (
    group_sum,
    row_index,
    with_window_measures,
    sum_before,
)
from rxsieve.sources.folders import materialize

# Maximum number of rows collected into a list in a single task.
MAX_GATHERED_ROWS = 100_000


def _compute_rank_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each group and distinct value, count the equal (``tie``), smaller (``below``) and total (``size``) rows."""
    counts = materialize(rows.groupBy(*keys, value).agg(F.count("*").alias("tie")))
    return with_window_measures(
        counts, keys, [value], {"below": sum_before("tie"), "size": group_sum("tie")}
    )


def compute_percentile_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """For each group and distinct value, return its 1-based rank, averaged over ties, divided by the group size."""
    mean_rank = col("below") + (col("tie") + 1) / 2
    return _compute_rank_counts(rows, keys, value).select(
        *keys, value, (mean_rank / col("size")).alias(output_col)
    )


def exact_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, quantile: float, output_col: str
) -> DataFrame:
    """Compute each group's linearly interpolated quantile. Spark's built-in would hold a group's values in one task."""
    position = (col("size") - 1) * quantile

    def contains_index(index: Column) -> Column:
        return (col("below") <= index) & (index < col("below") + col("tie"))

    lower, upper = F.min(value), F.max(value)
    return (
        _compute_rank_counts(rows, keys, value)
        .filter(contains_index(floor(position)) | contains_index(ceil(position)))
        .groupBy(*keys)
        .agg(
            (lower + (upper - lower) * F.max(position - floor(position))).alias(
                output_col
            )
        )
    )


def exact_quantile_by_size(
    rows: DataFrame,
    key: str,
    value: str,
    quantile: float,
    output_col: str,
    group_sizes: DataFrame,
    size: str,
) -> DataFrame:
    """Like ``exact_quantile``, given a ``group_sizes`` table with the row count ``size`` of each ``key``.

    Most groups are small enough to collect into lists with a single shuffle. Only the large ones are ranked in slices.
    """
    large_keys = broadcast(
        materialize(group_sizes.filter(col(size) > MAX_GATHERED_ROWS).select(key))
    )
    values = sort_array(collect_list(value))
    small_groups = (
        join_lookup(rows, large_keys, key, "anti")
        .groupBy(key)
        .agg(values.alias("values"), F.count("*").alias("size"))
    )
    # Nulls rank first, but collect_list drops them.
    position = (col("size") - 1) * quantile
    null_count = col("size") - array_size("values")
    bounds = [
        get("values", (index - null_count).cast("int"))
        for index in (floor(position), ceil(position))
    ]
    lower = least(*bounds)
    upper = greatest(*bounds)
    small_group_quantiles = small_groups.select(
        key, (lower + (upper - lower) * (position - floor(position))).alias(output_col)
    )
    if large_keys.isEmpty():
        return small_group_quantiles
    return union_all(
        small_group_quantiles,
        exact_quantile(
            join_lookup(rows, large_keys, key, "semi"),
            [key],
            value,
            quantile,
            output_col,
        ),
    )


def exact_quantile_boundaries(
    rows: DataFrame, keys: Sequence[str], value: str, num_buckets: int
) -> DataFrame:
    """Compute each group's quantile boundaries as ``cuts``.

    Boundary k, for k from 1 to ``num_buckets - 1``, is the smallest value with at least ``k / num_buckets`` of the
    group's rows at or below it.
    """
    scaled_rank = col("part") * col("size")
    return (
        _compute_rank_counts(rows, keys, value)
        .withColumn("part", explode(sequence(lit(1), lit(num_buckets - 1))))
        .filter(
            (num_buckets * col("below") < scaled_rank)
            & (scaled_rank <= num_buckets * (col("below") + col("tie")))
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(value)).alias("cuts"))
    )


def approximate_quantile_boundaries(value: str, count: int) -> Column:
    """Return an aggregate of ``count`` ascending equal-frequency boundaries, accurate to an eighth of a bucket."""
    num_buckets = count + 1
    quantiles = double_array([i / num_buckets for i in range(1, num_buckets)])
    return sort_array(percentile_approx(value, quantiles, 8 * num_buckets))


def with_global_rank(
    rows: DataFrame, order: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a 1-based global row number in ascending ``order``, without moving all rows to a single partition."""
    sort_cols = {
        f"_order_{index}": as_column(value) for index, value in enumerate(order)
    }
    ranked = with_window_measures(
        materialize(rows.withColumns(sort_cols)),
        [],
        list(sort_cols),
        {rank: row_index()},
    )
    return ranked.withColumn(rank, col(rank) + 1).drop(*sort_cols)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot group sends only ``count`` rows per task.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= count)


def get_top_rows(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order``, ranked from 1."""
    if count > MAX_GATHERED_ROWS:
        return (
            with_global_rank(rows, order, rank)
            .filter(col(rank) <= count)
            .withColumn(rank, col(rank).cast("int"))
        )
    entry = struct(struct(*order).alias("place"), struct(*rows.columns).alias("row"))
    top_entries = (
        rows.orderBy(*order)
        .limit(count)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_entries.select(posexplode("entries.row")).select(
        "col.*", (col("pos") + 1).alias(rank)
    )
