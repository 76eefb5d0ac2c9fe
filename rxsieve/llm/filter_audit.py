"""Audit how document filters overlap and what each one removes under every filter order.

Filters are evaluated once. Each corpus part is then split into id ranges, with one sorted posting list of failing
documents per filter. What a step removes depends only on the set of preceding filters, not on their order: it is the
filter's list minus the union of theirs. Each task therefore merges lists for every subset of the filters, Spark sums
the counts across ranges, and the orders are expanded last, when only a few rows per part remain.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rxsieve.llm.batches import map_batches, run_start_mask
from rxsieve.llm.corpus import text_or_empty
from rxsieve.llm.postings import difference, union
from rxsieve.operators.common.joins import join_lookup
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import create_literal_df

# These limits bound the cost: each range is merged once per filter subset, and the steps of all orders are broadcast.
MAX_FILTERS = 10
MAX_STEPS = 100_000

_IDS = pa.list_(pa.int64())
_LISTS = pa.list_(pa.list_(pa.int32()))
_POSTING_LISTS_SCHEMA = pa.schema(
    {"part": pa.string(), "doc_ids": _IDS, "failing": _LISTS, "labelled": _LISTS}
)
_COUNT_COLUMNS = ("earlier", "filter", "kept", "removed", "redundant")
_STEP_COUNTS_SCHEMA = pa.schema(
    {"part": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64()), "lost": _IDS}
)


def evaluate_filters(
    documents: DataFrame, part: Column, filters: Mapping[str, Column], copy_filter: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a failure flag for each of ``filters`` and for ``copy_filter``.

    ``copy_filter`` names the exact-duplicate filter, which fails a row if a smaller id in any part has the same text.
    Null and empty texts are equal. A row with a null id is neither a duplicate nor an original, and rows that share
    an id are not duplicates of each other.
    """
    conditions = (condition.alias(name) for name, condition in filters.items())
    digest = unhex(sha2(text_or_empty(), 256)).alias("_digest")
    flagged_df = materialize(
        documents.select(
            col("doc_id").cast("long"), part.alias("part"), digest, *conditions
        )
    )
    id_bounds_df = flagged_df.groupBy("_digest").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")
    )
    joined_df = join_lookup(flagged_df, id_bounds_df.where("_first < _last"), "_digest")
    return joined_df.select(
        "doc_id", "part", *filters, (col("doc_id") > col("_first")).alias(copy_filter)
    )


def with_labels(
    results_df: DataFrame, labels_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a flag per condition that is true if any row of ``labels_df`` with the same ``doc_id`` satisfies it."""
    flags_df = labels_df.groupBy("doc_id").agg(
        *(bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    return join_lookup(results_df, flags_df.where(col("doc_id").isNotNull()), "doc_id")


def _split_into_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    def to_flag_matrix(name: str) -> np.ndarray:
        return (
            batch[name]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
            .T
        )

    flag_matrices = {name: to_flag_matrix(name) for name in ("failing", "labelled")}
    ranges = [
        {
            "part": batch["part"][start].as_py(),
            "doc_ids": batch["doc_id"][start:end].to_pylist(),
            **{
                name: [np.flatnonzero(mask[start:end]).tolist() for mask in matrix]
                for name, matrix in flag_matrices.items()
            },
        }
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["part"])).tolist(), batch.num_rows]
        )
    ]
    return pa.RecordBatch.from_pylist(ranges, _POSTING_LISTS_SCHEMA)


def build_posting_lists(
    results_df: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``part`` and range of sorted ``doc_ids``, with ``failing`` and ``labelled`` posting lists.

    Each boolean column in ``filters`` and ``labels`` gets one list. Lists hold indices into ``doc_ids``, so rows with
    duplicate or null ids remain distinct. A range spans at most one Arrow batch, regardless of the size of its part.
    """

    def to_flag_array(names: Sequence[str]) -> Column:
        return array(*(coalesce(name, lit(False)) for name in names)).cast(
            "array<boolean>"
        )

    part = coalesce(col("part").cast("string"), lit("")).alias("part")
    columns = (
        part,
        col("doc_id").cast("long"),
        to_flag_array(filters).alias("failing"),
        to_flag_array(labels).alias("labelled"),
    )
    flags_df = materialize(results_df.select(*columns))
    partitioned_df = flags_df.repartitionByRange(
        get_shuffle_partitions(flags_df.sparkSession), "part", "doc_id"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(flags_df.columns),
        _split_into_ranges,
        from_arrow_schema(_POSTING_LISTS_SCHEMA),
    )


def _compute_step_counts(
    part: str, size: int, failing: list[list[int]], labelled: list[list[int]]
) -> Iterator[dict]:
    """Yield one range's counts for each filter and each set of preceding filters, stored as the bitmask ``earlier``."""
    for prior_mask in range((1 << len(failing)) - 1):
        already_removed = union(
            *(
                postings
                for index, postings in enumerate(failing)
                if prior_mask >> index & 1
            )
        )
        for index, postings in enumerate(failing):
            if not prior_mask >> index & 1:
                removed = difference(postings, already_removed)
                counts = (
                    prior_mask,
                    index,
                    size - len(already_removed) - len(removed),
                    len(removed),
                    len(postings) - len(removed),
                )
                lost_counts = [
                    len(removed) - len(difference(removed, label_postings))
                    for label_postings in labelled
                ]
                yield {
                    "part": part,
                    **dict(zip(_COUNT_COLUMNS, counts, strict=True)),
                    "lost": lost_counts,
                }


def _compute_range_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield pa.RecordBatch.from_pylist(
                list(_compute_step_counts(**row.as_py())), _STEP_COUNTS_SCHEMA
            )


def _steps(
    filters: Sequence[str], orders: Iterable[Sequence[str]]
) -> Iterator[tuple[str, int, int, int]]:
    separator = "" if all(len(name) == 1 for name in filters) else ","
    for order in orders:
        indices = [filters.index(name) for name in order]
        if len(set(indices)) < len(indices):
            raise ValueError(f"the order {order} applies a filter twice")
        for position, index in enumerate(indices):
            yield separator.join(order), position + 1, sum(
                1 << prior for prior in indices[:position]
            ), index


def audit_filters(
    results_df: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str] = (),
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return counts per ``part``, ``filter_order`` and 1-based ``step``, including zeros. Defaults to all orders.

    ``results_df`` has ``doc_id``, ``part`` and a boolean column for each of ``filters`` (true = failed) and ``labels``.
    The counts are: ``kept``, rows remaining after the step; ``removed``, rows the step removes; ``redundant``, rows
    that fail its filter but were already removed; ``unique_fails``, rows that fail only this filter; ``<label>_lost``,
    removed rows with that label; and ``shapley``, the filter's removals summed over all possible orders, which equals
    its Shapley value times the number of orders.

    Null filter results and labels are treated as false, and a null part as the empty string. Every row is counted,
    including duplicates and rows with a null id. Other columns are ignored. Empty input produces no rows.
    """
    num_filters = len(filters)
    if (
        not 1 <= num_filters <= MAX_FILTERS
        or num_filters * (len(orders) if orders else math.factorial(num_filters))
        > MAX_STEPS
    ):
        raise ValueError(
            f"audit 1 to {MAX_FILTERS} filters, in orders with at most {MAX_STEPS} steps together"
        )
    schema = "filter_order string, step int, earlier long, filter long"
    steps_df = create_literal_df(
        results_df.sparkSession,
        _steps(filters, orders or permutations(filters)),
        schema,
    )

    ranges_df = (
        build_posting_lists(results_df, filters, labels)
        .withColumn("size", F.size("doc_ids"))
        .drop("doc_ids")
    )
    lost_columns = {
        f"{label}_lost": col("lost")[index] for index, label in enumerate(labels)
    }
    counts_df = ranges_df.mapInArrow(
        _compute_range_counts, from_arrow_schema(_STEP_COUNTS_SCHEMA)
    ).withColumns(lost_columns)
    sums = (
        F.sum(name).alias(name)
        for name in ("kept", "removed", "redundant", *lost_columns)
    )
    totals_df = counts_df.groupBy("part", "earlier", "filter").agg(*sums)

    num_prior = bit_count("earlier")
    removed = col("removed")
    shapley_weights = lit(
        [
            math.factorial(k) * math.factorial(num_filters - 1 - k)
            for k in range(num_filters)
        ]
    )
    filter_window = Window.partitionBy("part", "filter")
    filter_metrics = {
        "unique_fails": F.sum(when(num_prior == num_filters - 1, removed)).over(
            filter_window
        ),
        "shapley": F.sum(removed * shapley_weights[num_prior]).over(filter_window),
    }
    return (
        totals_df.withColumns(filter_metrics)
        .join(broadcast(steps_df), ["earlier", "filter"])
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *lost_columns,
            "shapley",
        )
    )
