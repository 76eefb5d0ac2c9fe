"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Vectors are sparse lists of terms with signed integer weights, stored in an inverted index whose segments are sorted
by id. A term's upper bound is its maximum contribution to a score. The lowest-bound terms, which together cannot
exceed the current k-th score, are non-essential: candidates come only from the postings of the essential terms, and
non-essential terms are probed only while a candidate can still reach the top k. Per-task results are then merged.

The index is built and persisted once. Queries are broadcast in blocks of bounded size, so indexed vectors are never
shuffled again. Each block searches the segments in waves of increasing size and carries each query's k-th score
forward, so later tasks start with a pruning threshold and return very few rows.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    forall,
    format_string,
    lit,
    log,
    raise_error,
    rint,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rxsieve.llm.batches import (
    Batches,
    lists_of,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.operators.common.ordered import with_window_measures, sum_before
from rxsieve.operators.common.ranks import top_per_group
from rxsieve.sources.folders import (
    list_names,
    materialize,
    create_scratch_folder,
    write_and_reload,
)
from rxsieve.sources.versions import new_version, require_latest_version

# A task holds one segment and one query block in memory. Each may exceed its limit by at most one vector.
WEIGHTS_PER_SEGMENT = 1_000_000
WEIGHTS_PER_BLOCK = 2_000_000

# Each task's first segment is smaller by this factor. It provides the threshold used to prune the next segment.
FIRST_SEGMENT_DIVISOR = 32

# Parquet is read in batches of many rows, but a batch never spans files.
SEGMENTS_PER_FILE = 4

# Approximate growth factor in the number of segments from one wave to the next.
WAVE_GROWTH = 32

_LONG_LIMIT = 2**63
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "overflow": pa.int32(),
        "score": pa.int64(),
    }
)


def quantise(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Quantise dense vectors for ``top_k``: each dimension becomes one of the ``terms``, with weight floor(scale * x).

    Weights remain doubles, which represent the floored values exactly at any magnitude. Vectors that are null or
    have a null or non-finite component are dropped.
    """

    def floor(x: Column) -> Column:
        return rint(x) - (rint(x) > x).cast("int")

    vector = col(vector_column).cast("array<double>")
    finite_df = embeddings.where(
        forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    )
    return finite_df.select(
        col(id_column).alias("id"),
        transform(vector, lambda _, dimension: dimension).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


class Postings(NamedTuple):
    """A term's posting list in one segment. Terms in at least half the rows are stored densely for direct lookup."""

    rows: np.ndarray | slice
    weights: np.ndarray
    lowest: int
    highest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, size: int) -> "Postings":
        """Build a posting list from the ascending ``rows`` that contain the term, in a segment of ``size`` rows."""
        lowest = min(0, int(weights.min()))
        highest = max(0, int(weights.max()))
        fits_int64 = max(-lowest, highest) < _LONG_LIMIT
        int_weights = (
            weights.astype(np.int64)
            if fits_int64
            else np.array(list(map(int, weights)), object)
        )
        if 2 * len(rows) < size:
            return cls(rows, int_weights, lowest, highest)
        dense_weights = np.zeros(size, int_weights.dtype)
        dense_weights[rows] = int_weights
        return cls(slice(None), dense_weights, lowest, highest)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of ``rows``, or 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.weights[rows]
        positions = np.searchsorted(self.rows[:-1], rows)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class _QueryTerm(NamedTuple):
    bound: int
    weight: int
    postings: Postings


def build_inverted_index(vectors: pa.Table) -> pa.RecordBatch:
    """Encode vectors sorted by id as one index row, holding their ``ids`` and the posting list of each term."""
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    columns = {
        "ids": vectors["id"].to_numpy(),
        "terms": unique_terms,
        "starts": starts,
        "rows": np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            term_lists.value_lengths().to_numpy(),
        )[order],
        "weights": vectors["weights"].combine_chunks().flatten().to_numpy()[order],
    }
    return pa.record_batch(
        {
            name: lists_of(lengths_to_offsets([len(arr)]), arr)
            for name, arr in columns.items()
        }
    )


class IndexSegment:
    """A searchable in-memory segment, decoded from one index row."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.ids, terms, starts, rows, weights = (
            column.flatten().to_numpy() for column in row.columns
        )
        term_entries = zip(
            terms.tolist(),
            np.split(rows, starts)[1:],
            np.split(weights, starts)[1:],
            strict=True,
        )
        self.postings = {
            term: Postings.of(*arrays, len(self.ids)) for term, *arrays in term_entries
        }
        self.largest_weight = max(
            1, int(weights.max(initial=0)), -int(weights.min(initial=0))
        )

    def beating(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the vectors that score above ``threshold``."""
        matched = (
            (weight, self.postings[term])
            for term, weight in query.items()
            if weight and term in self.postings
        )
        terms = [
            _QueryTerm(weight * (p.highest if weight > 0 else p.lowest), weight, p)
            for weight, p in matched
        ]
        terms.sort(key=attrgetter("bound"))
        cumulative_bounds = list(accumulate(term.bound for term in terms))
        n_non_essential = bisect_right(cumulative_bounds, threshold)
        # Fall back to Python integers if int64 could overflow; they are slow but have arbitrary precision.
        dtype = (
            np.int64
            if sum(map(abs, query.values())) * self.largest_weight < _LONG_LIMIT
            else object
        )

        # With a negative threshold, even rows that match no query term qualify.
        scores = np.zeros(len(self.ids), dtype)
        is_candidate = np.full(len(self.ids), threshold < 0)
        for _, weight, postings in terms[n_non_essential:]:
            scores[postings.rows] += weight * postings.weights.astype(dtype, copy=False)
            is_candidate[postings.rows] = True
        rows = np.flatnonzero(is_candidate)
        scores = scores[is_candidate]

        for index in reversed(range(n_non_essential)):
            competitive = (scores > threshold - cumulative_bounds[index]).nonzero()[0]
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            scores += terms[index].weight * terms[index].postings.probe(rows).astype(
                dtype, copy=False
            )
        return self.ids[rows[scores > threshold]], scores[scores > threshold]


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    weights_type = (
        "array<double>"
        if dict(vectors.dtypes)["weights"] == "array<double>"
        else "array<long>"
    )
    column_types = {"id": "long", "terms": "array<long>", "weights": weights_type}
    non_null_df = vectors.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    ).dropna()
    return (
        non_null_df.groupBy("id")
        .agg(F.max(struct("terms", "weights")).alias("vector"))
        .select("id", "vector.*")
    )


def _build_segments(batches: Batches, weights_per_segment: int) -> Batches:
    buffered = []
    remaining = max(1, weights_per_segment // FIRST_SEGMENT_DIVISOR)
    for batch in batches:
        while batch.num_rows:
            offsets = lengths_to_offsets(batch["terms"].value_lengths().to_numpy() + 1)
            n_rows = min(int(np.searchsorted(offsets, remaining)), batch.num_rows)
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - offsets[n_rows]
            if remaining <= 0:
                yield build_inverted_index(pa.Table.from_batches(buffered))
                buffered, remaining = [], weights_per_segment
    if buffered:
        yield build_inverted_index(pa.Table.from_batches(buffered))


def write_index(
    vectors: DataFrame, folder: str, weights_per_segment: int = WEIGHTS_PER_SEGMENT
) -> None:
    """Write an index of ``vectors`` as a new version in ``folder``. See ``top_k`` for how input rows are handled.

    As in a skip list, about one in ``WAVE_GROWTH`` segments at each ``level`` is promoted to the next level.
    """
    deduped = _deduplicate_by_id(vectors).sortWithinPartitions("id")
    weights_type = dict(deduped.dtypes)["weights"]
    schema = f"ids array<long>, terms array<long>, starts array<long>, rows array<int>, weights {weights_type}"
    segments = map_arrow_partitions(
        deduped,
        partial(_build_segments, weights_per_segment=weights_per_segment),
        schema,
    )
    level = F.floor(
        log(
            float(WAVE_GROWTH),
            2**32 / (shiftrightunsigned(xxhash64(col("ids")[0]), 32) + 1),
        )
    )
    writer = segments.withColumn("level", level).write.option(
        "maxRecordsPerFile", SEGMENTS_PER_FILE
    )
    with new_version(vectors.sparkSession, folder) as version:
        writer.partitionBy("level").parquet(version.path("segments"))


def _read_index_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the index levels, highest first, combining those expected to have less than one file per core."""
    if not any(name.startswith("level=") for name in list_names(spark, path)):
        return []
    index = spark.read.parquet(path)
    level = col("level")
    files_per_core = len(index.inputFiles()) / spark.sparkContext.defaultParallelism
    top_level = max(0, round(math.log(files_per_core, WAVE_GROWTH)))
    predicates = [
        level >= top_level,
        *(level == lower_level for lower_level in reversed(range(top_level))),
    ]
    return [index.where(predicate).drop("level") for predicate in predicates]


def _iter_query_blocks(
    queries: DataFrame, weights_per_block: int
) -> Iterator[pa.Table]:
    """Yield the queries in blocks split by cumulative size, collecting only one block to the driver at a time."""
    spark = queries.sparkSession
    deduped = materialize(_deduplicate_by_id(queries))
    size = F.size("terms") + 1
    if deduped.agg(zeroifnull(F.sum(size))).first()[0] <= weights_per_block:
        yield deduped.toArrow()
        return
    offsets_df = with_window_measures(deduped, [], ["id"], {"block": sum_before(size)})
    path = f"{create_scratch_folder(spark)}/blocks"
    offsets_df.withColumn(
        "block", expr(f"block div {weights_per_block}")
    ).write.partitionBy("block").parquet(path)
    for name in list_names(spark, path):
        if name.startswith("block="):
            yield spark.read.schema(deduped.schema).parquet(f"{path}/{name}").toArrow()


def _search_segments(
    batches: Batches, block: Broadcast, known: Broadcast, k: int, exclude_own_id: bool
) -> Batches:
    """Yield a partition's top ``k`` hits for each query.

    Hits are compared as ``(-score, id)`` tuples and must sort before the query's cutoff. ``known`` holds the cutoffs
    from earlier waves.
    """
    ids = block.value["id"].to_pylist()
    terms = block.value["terms"]
    weights = block.value["weights"]
    cutoffs = {query_id: known.value.get(query_id, (math.inf, 0)) for query_id in ids}
    best: dict[int, list[tuple[int, int]]] = {query_id: [] for query_id in ids}
    for segment in (
        IndexSegment(batch.slice(row, 1))
        for batch in batches
        for row in range(batch.num_rows)
    ):
        for query_id, query_terms, query_weights in zip(
            ids, terms, weights, strict=True
        ):
            query = dict(
                zip(
                    query_terms.values.to_pylist(),
                    map(int, query_weights.values.to_pylist()),
                    strict=True,
                )
            )
            cutoff, excluded = cutoffs[query_id], query_id if exclude_own_id else None
            can_win_tiebreak = int(segment.ids[0]) < cutoff[1]
            hit_ids, scores = segment.beating(query, -cutoff[0] - can_win_tiebreak)
            top_indices = np.argsort(-scores, kind="stable")[: k + 1]
            hits = zip(
                (-scores[top_indices]).tolist(),
                hit_ids[top_indices].tolist(),
                strict=True,
            )
            best[query_id] = sorted(
                best[query_id]
                + [hit for hit in hits if hit < cutoff and hit[1] != excluded]
            )[:k]
            if len(best[query_id]) == k:
                cutoffs[query_id] = best[query_id][-1]

    def to_row(query_id: int, hit_id: int, score: int) -> dict:
        overflow = (score >= _LONG_LIMIT) - (score < -_LONG_LIMIT)
        return {
            "query_id": query_id,
            "id": hit_id,
            "overflow": overflow,
            "score": None if overflow else score,
        }

    rows = [
        to_row(query_id, hit_id, -neg_score)
        for query_id, hits in best.items()
        for neg_score, hit_id in hits
    ]
    yield pa.RecordBatch.from_pylist(rows, _HITS_SCHEMA)


def _search_block(
    queries: pa.Table, waves: list[DataFrame], k: int, exclude_own_id: bool, path: str
) -> None:
    """Write a query block's ranked hits to ``path``, merging each wave's hits with those of the earlier waves."""
    sc = waves[0].sparkSession.sparkContext
    block, top_hits = sc.broadcast(queries), None
    for wave in waves:
        kth_hits = (
            []
            if top_hits is None
            else top_hits.where(col("rank") == k).dropna().collect()
        )
        cutoffs = sc.broadcast({hit.query_id: (-hit.score, hit.id) for hit in kth_hits})
        search_partition = partial(
            _search_segments,
            block=block,
            known=cutoffs,
            k=k,
            exclude_own_id=exclude_own_id,
        )
        hits = map_arrow_partitions(
            wave, search_partition, from_arrow_schema(_HITS_SCHEMA)
        )
        candidates = (
            hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        )
        merged = top_per_group(
            candidates, ["query_id"], [desc("overflow"), desc("score"), "id"], k, "rank"
        )
        top_hits = (
            write_and_reload(merged, path) if wave is waves[-1] else materialize(merged)
        )
        cutoffs.destroy()
    block.destroy()


def search_index(
    queries: DataFrame,
    folder: str,
    k: int,
    *,
    exclude_own_id: bool = False,
    weights_per_block: int = WEIGHTS_PER_BLOCK,
) -> DataFrame:
    """Run a ``top_k`` search against the index that ``write_index`` stored in ``folder``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark, paths = queries.sparkSession, []
    if waves := _read_index_levels(
        spark, require_latest_version(spark, folder).path("segments")
    ):
        results_folder = create_scratch_folder(spark)
        for block_id, block in enumerate(
            _iter_query_blocks(queries, weights_per_block)
        ):
            paths.append(f"{results_folder}/{block_id}")
            _search_block(block, waves, k, exclude_own_id, paths[-1])
    overflow_error = raise_error(
        format_string(
            "the score of %d for query %d is too large for a long", "id", "query_id"
        )
    )
    hits = spark.read.schema("query_id long, rank int, id long, score long").parquet(
        *paths
    )
    return hits.withColumn("score", coalesce("score", overflow_error))


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, *, exclude_own_id: bool = False
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an ``id``, distinct ``terms`` and one integer-valued entry in ``weights`` per term; other columns
    are ignored. Ties are broken by the smaller id. Missing terms have weight 0, so vectors may have any length and an
    empty vector scores 0. Rows with a null in these columns are dropped. Rows with the same id are deduplicated by
    keeping the greatest vector. If either input is empty, no rows are returned. Scores are exact for weights of any
    magnitude; only the returned scores must fit in a long.
    """
    folder = f"{create_scratch_folder(vectors.sparkSession)}/index"
    write_index(vectors, folder)
    return search_index(queries, folder, k, exclude_own_id=exclude_own_id)
