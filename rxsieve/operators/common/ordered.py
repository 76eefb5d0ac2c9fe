"""Skew-resistant ordered window measures for groups of any size.

A plain window sorts each group in a single task. This module first samples the data to detect large groups and
range-partitions them into consecutive slices. Each slice gets its own window, and one summary row per slice carries
sums, maxima and last values across slice boundaries. The sample only determines the boundaries: results are exact
wherever they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from rxsieve.functions.numeric import as_column
from rxsieve.operators.common.search import with_bucket_index
from rxsieve.session import get_shuffle_partitions

# Slices are hashed to shuffle partitions, so having several per partition balances the load.
SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 16
MIN_ROWS_PER_SLICE = 10_000
MIN_SLICES = 16

# Bounds the sample, the boundary list and the slice summary table, regardless of input size.
MAX_SLICES = 8192


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, with its per-slice aggregate and a function to merge in the carry from other slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the running sum over the group's preceding rows; 0 for the first row."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        summarise=lambda column, _: F.sum(column),
        combine=_add_carry,
    )


def row_index() -> WindowMeasure:
    """Return a measure for the zero-based index of a row within its group."""
    return sum_before(lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarise=lambda column, _: F.sum(column),
        combine=lambda own, carried: coalesce(carried, own),
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the running maximum over the group's preceding rows; null for the first row."""
    return WindowMeasure(
        as_column(value),
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarise=lambda column, _: F.max(column),
        combine=greatest,
    )


def lag_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for the first row."""
    return WindowMeasure(
        struct(*columns),
        over=lambda column, window: lag(column).over(window),
        summarise=max_by,
        combine=coalesce,
    )


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a sort key that orders rows by group, then by ``order`` within the group."""
    group = struct(*keys) if keys else lit(0)
    return struct(group.alias("group"), struct(*order).alias("place"))


def _find_slice_boundaries(rows: DataFrame, position: Column) -> tuple[Column, int]:
    """Return a literal array of the ascending positions at which to split large groups, and its length."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    row_count = rows.count()
    num_slices = max(
        MIN_SLICES,
        min(
            num_partitions * SLICES_PER_PARTITION,
            row_count // MIN_ROWS_PER_SLICE,
            MAX_SLICES,
        ),
    )
    step = SAMPLED_ROWS_PER_SLICE
    sample = rows.select(position.alias("position")).sample(
        min(1.0, num_slices * step / max(row_count, 1)), seed=0
    )

    def is_boundary(candidate: Column, index: Column) -> Column:
        return (index % step == 0) & (
            candidate["group"] == get("sample", index - step)["group"]
        )

    boundaries = sample.agg(
        sort_array(collect_list("position")).alias("sample")
    ).select(F.filter("sample", is_boundary).alias("cuts"))
    boundaries_json, num_boundaries = boundaries.select(
        to_json("cuts"), size("cuts")
    ).first()
    return (
        from_json(lit(boundaries_json), boundaries.schema["cuts"].dataType),
        num_boundaries,
    )


def _with_slice_ids(
    rows: DataFrame, position: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add ``_slice``: 2i for the slice ending at boundary i, and 2i + 1 for rows after a group's last boundary i.

    It is null for groups that are not split.
    """
    indexed = with_bucket_index(
        rows.withColumn("_position", position),
        boundaries,
        "_position",
        num_boundaries,
        "_cut",
    )
    next_index = col("_cut")
    group = col("_position.group")
    has_next, has_previous = (
        get(boundaries, next_index - offset)["group"] == group for offset in (0, 1)
    )
    return indexed.select(
        *rows.columns,
        when(has_next, 2 * next_index)
        .when(has_previous, 2 * next_index - 1)
        .alias("_slice"),
    )


def scan_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Like ``with_window_measures``, but using a plain window. Use only for groups of known bounded size."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add ``measures`` over a window partitioned by ``keys`` and sorted by ascending ``order``, which must have no ties.

    ``rows`` is read more than once, so it should be a materialized table or a projection of one.
    """
    position = _position(keys, order)
    boundaries, num_boundaries = _find_slice_boundaries(rows, position)
    if num_boundaries == 0:
        return scan_small_groups(rows, keys, order, measures)

    sliced = _with_slice_ids(rows, position, boundaries, num_boundaries)
    across_slices = Window.partitionBy(
        get(boundaries, shiftright("_slice", 1))["group"]
    ).orderBy("_slice")
    carried = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy("_slice")
        .agg(
            *(
                measure.summarise(measure.value, position["place"]).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                f"_in_{name}": measure.over(col(name), across_slices)
                for name, measure in measures.items()
            }
        )
        .drop(*measures)
    )
    combined = (
        measure.combine(col(name), col(f"_in_{name}")).alias(name)
        for name, measure in measures.items()
    )
    within_slices = scan_small_groups(sliced, [*keys, "_slice"], order, measures)
    # There are at most two summary rows per boundary, so this broadcast is bounded by MAX_SLICES.
    return within_slices.join(broadcast(carried), "_slice", "left").select(
        *rows.columns, *combined
    )
