"""Passage deduplication with a sparse suffix array (Lee et al., 2022; Grabowski and Raniszewski, 2015).

Every window of ``min_words`` words is anchored at its minimiser: the word n-gram (seed) with the smallest hash.
Identical windows have their anchor at the same offset, so only suffixes that start at an anchor are kept (about one
in twenty), and only if their seed occurs more than once. The suffixes are bucketed by seed and sorted. Adjacent
suffixes are compared to extend each match to the right, and matches are then extended to the left.

The result is exact: a word is covered if and only if it lies in a window that also occurs elsewhere.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rxsieve.llm.batches import Batches, map_batches, map_arrow_partitions
from rxsieve.llm.corpus import WORD_PATTERN, join_as_struct, rewrite_texts, row_key
from rxsieve.llm.expressions import (
    join_kept_parts,
    keep_runs,
    let,
    find_matches,
    merge_spans,
    span,
)
from rxsieve.operators.common.joins import join_lookup
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import materialize

# The 64-bit FNV prime, used as the base of the rolling hash over word hashes.
HASH_BASE = np.uint64(0x100000001B3)
WINDOWS_PER_STEP = 16_384

# Seeds with more suffixes than this are salted across several buckets.
SUFFIXES_PER_BUCKET = 512

_LOCATION_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "position": pa.int32(),
}
_ANCHOR_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "seed": pa.int64(),
        "first_window": pa.int32(),
        "last_window": pa.int32(),
    }
)
_BUCKET_FIELDS = {"bucket": pa.int32(), "is_split": pa.bool_()}
_SUFFIX_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, **_BUCKET_FIELDS, "suffix": pa.binary(), "before": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "end": pa.int32(),
        "is_later": pa.bool_(),
        "open_window": pa.binary(),
    }
)


@dataclass(frozen=True)
class PassageDedupSettings:
    """Passage deduplication parameters.

    A passage has at least ``min_words`` words and must match exactly, ignoring the ASCII whitespace between words.
    ``seed_words`` is the minimiser length. It affects performance only, never the result.
    """

    min_words: int = 50
    seed_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError(f"seed_words must be from 1 to min_words: {self}")

    @property
    def seeds_per_window(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_words - self.seed_words + 1


def _find_minimisers(text: bytes, rule: PassageDedupSettings) -> np.ndarray:
    """Return a 4 x n array of each anchor's position, seed hash, first window and last window."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < rule.min_words:
        return np.empty((4, 0), np.int64)
    seed_hashes = word_hashes
    for offset in range(1, rule.seed_words):
        seed_hashes = seed_hashes[:-1] * HASH_BASE + word_hashes[offset:]
    windows = sliding_window_view(seed_hashes, rule.seeds_per_window)
    chunks = (
        windows[start : start + WINDOWS_PER_STEP]
        for start in range(0, len(windows), WINDOWS_PER_STEP)
    )
    anchors = np.concatenate([chunk.argmin(axis=1) for chunk in chunks]) + np.arange(
        len(windows)
    )
    first_windows = np.flatnonzero(np.diff(anchors, prepend=-1))
    last_windows = np.append(first_windows[1:], len(windows)) - 1
    return np.stack(
        [
            anchors[first_windows],
            seed_hashes[anchors[first_windows]].view(np.int64),
            first_windows,
            last_windows,
        ]
    )


def _find_anchors(batch: pa.RecordBatch, rule: PassageDedupSettings) -> pa.RecordBatch:
    minimisers = [_find_minimisers(text.as_py(), rule) for text in batch["text"]]
    row_keys = batch["row_key"].take(
        np.repeat(
            np.arange(len(minimisers)), [anchors.shape[1] for anchors in minimisers]
        )
    )
    return pa.record_batch(
        [*row_keys.flatten(), *np.concatenate(minimisers, axis=1)],
        names=_ANCHOR_SCHEMA.names,
    ).cast(_ANCHOR_SCHEMA)


def _find_shared_anchors(documents: DataFrame, rule: PassageDedupSettings) -> DataFrame:
    """Return, per ``row_key``, the ``anchors`` whose seed occurs more than once in the corpus, with their buckets."""
    valid_df = documents.where(col("doc_id").isNotNull() & col("text").isNotNull())
    texts = valid_df.select(row_key().alias("row_key"), col("text").cast("binary"))
    anchors = materialize(
        map_batches(
            texts, partial(_find_anchors, rule=rule), from_arrow_schema(_ANCHOR_SCHEMA)
        )
    )
    repeated_seeds = anchors.groupBy("seed").count().where("count > 1")
    num_buckets = ceil(col("count") / SUFFIXES_PER_BUCKET)
    bucket = F.hash("seed", pmod(xxhash64(*_LOCATION_FIELDS), num_buckets))
    is_split = (num_buckets > 1).cast("int")
    return materialize(
        join_lookup(anchors, repeated_seeds, "seed", "inner")
        .groupBy(struct("doc_id", "text_hash").alias("row_key"))
        .agg(
            collect_set(
                array("position", "first_window", "last_window", bucket, is_split)
            ).alias("anchors")
        )
    )


def _join_with_trailing_spaces(words: list[bytes]) -> bytes:
    """Join words with a space after each, so texts that start with the same words sort next to each other."""
    return b" ".join([*words, b""])


def _extract_suffixes(batches: Batches, rule: PassageDedupSettings) -> Batches:
    """Yield each anchor's ``suffix`` and reversed left context (``before``), both limited to the anchor's windows."""
    for batch in batches:
        rows = []
        for text, doc_anchors in zip(
            batch["text"], batch["finding"].to_pylist(), strict=True
        ):
            words = text.as_py().split()
            for position, first_window, last_window, bucket, is_split in doc_anchors[
                "anchors"
            ]:
                suffix = words[position : last_window + rule.min_words]
                left_context = words[first_window:position][::-1]
                context = {
                    "position": position,
                    "suffix": _join_with_trailing_spaces(suffix),
                    "before": _join_with_trailing_spaces(left_context),
                }
                rows.append(
                    {
                        **doc_anchors["row_key"],
                        **context,
                        "bucket": bucket,
                        "is_split": bool(is_split),
                    }
                )
                if len(rows) == WINDOWS_PER_STEP:
                    yield pa.RecordBatch.from_pylist(rows, _SUFFIX_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _SUFFIX_SCHEMA)


def _encode_words(
    texts: pa.BinaryArray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``_join_with_trailing_spaces`` output. Return a matrix of word codes and the word counts."""
    words = pc.split_pattern(texts, b" ")
    lengths = words.value_lengths().to_numpy()
    codes = np.zeros((len(texts), max_words + 1), np.int32)
    codes[np.arange(max_words + 1) < lengths[:, None]] = (
        words.flatten().dictionary_encode().indices.to_numpy()
    )
    return codes, lengths - 1


def _dense_rank_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each ``(primary, secondary)`` pair."""
    return np.unique(primary.astype(np.int64) << 32 | secondary, return_inverse=True)[1]


def _rank_by_corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    doc_ids, text_hashes, positions = (
        np.unique(batch[name].to_numpy(), return_inverse=True)[1]
        for name in _LOCATION_FIELDS
    )
    return _dense_rank_pairs(_dense_rank_pairs(doc_ids, text_hashes), positions)


def _extend_matches(
    batch: pa.RecordBatch, rule: PassageDedupSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three window masks, indexed by sorted suffix and left offset (words from window start to suffix).

    The masks mark windows that have a match in this batch, windows that have an earlier match, and unresolved
    windows, which have no earlier match here but belong to a run of suffixes that may continue in another batch.
    """
    right_codes, right_lengths = _encode_words(batch["suffix"], rule.min_words)
    left_codes, left_lengths = _encode_words(batch["before"], rule.min_words)
    match_lengths = np.logical_and.accumulate(
        right_codes[1:] == right_codes[:-1], axis=1
    ).sum(axis=1)
    lcp_lengths = np.minimum(np.append(0, match_lengths), right_lengths)

    left_offsets = np.arange(rule.seeds_per_window)
    is_window = (left_offsets <= left_lengths[:, None]) & (
        rule.min_words - left_offsets <= right_lengths[:, None]
    )
    is_repeated = np.zeros_like(is_window)
    is_later = np.zeros_like(is_window)
    corpus_ranks = _rank_by_corpus_order(batch)
    left_group_ids = np.zeros(len(lcp_lengths), np.int64)
    for offset in left_offsets:
        right_group_ids = np.cumsum(lcp_lengths < rule.min_words - offset)
        rows = np.flatnonzero(is_window[:, offset])
        group_ids = _dense_rank_pairs(right_group_ids[rows], left_group_ids[rows])
        min_ranks = np.full(len(rows), len(corpus_ranks))
        np.minimum.at(min_ranks, group_ids, corpus_ranks[rows])
        is_later[rows, offset] = corpus_ranks[rows] > min_ranks[group_ids]
        is_repeated[rows, offset] = (
            np.bincount(group_ids, is_later[rows, offset])[group_ids] > 0
        )
        left_group_ids = _dense_rank_pairs(left_group_ids, left_codes[:, offset])

    run_ids = np.cumsum(lcp_lengths < rule.seed_words)
    may_span_batches = (
        (run_ids == run_ids[0])
        | (run_ids == run_ids[-1])
        | batch["is_split"].to_numpy(zero_copy_only=False)
    )
    return is_repeated, is_later, is_window & ~is_later & may_span_batches[:, None]


def _windows_to_spans(
    batch: pa.RecordBatch,
    mask: np.ndarray,
    rule: PassageDedupSettings,
    *,
    is_later: bool,
) -> pa.RecordBatch:
    """Merge the windows in ``mask`` into one span per suffix. They all contain the seed, so the span is contiguous."""
    rows = np.flatnonzero(mask.any(axis=1))
    min_offsets = mask[rows].argmax(axis=1)
    max_offsets = rule.seeds_per_window - 1 - mask[rows, ::-1].argmax(axis=1)
    doc_ids, text_hashes, positions = (
        batch[name].to_numpy()[rows] for name in _LOCATION_FIELDS
    )
    starts = positions - max_offsets
    ends = positions - min_offsets + rule.min_words
    columns = [
        doc_ids,
        text_hashes,
        starts,
        ends,
        np.full(len(rows), is_later),
        pa.nulls(len(rows)),
    ]
    return pa.record_batch(columns, names=_MATCH_SCHEMA.names).cast(_MATCH_SCHEMA)


def _iter_unresolved_windows(
    batch: pa.RecordBatch, is_unresolved: np.ndarray, rule: PassageDedupSettings
) -> Iterator[dict]:
    """Yield the windows that must be compared across batches, each keyed by a 128-bit hash of its words."""
    rows = np.flatnonzero(is_unresolved.any(axis=1))
    for row, record in zip(rows, batch.take(rows).to_pylist(), strict=True):
        left_context = record["before"].split()[::-1]
        words = left_context + record["suffix"].split()
        for offset in np.flatnonzero(is_unresolved[row]).tolist():
            start = record["position"] - offset
            local_start = len(left_context) - offset
            digest = xxhash.xxh3_128_digest(
                b" ".join(words[local_start : local_start + rule.min_words])
            )
            location = {
                "doc_id": record["doc_id"],
                "text_hash": record["text_hash"],
                "position": start,
            }
            yield location | {"end": start + rule.min_words, "open_window": digest}


def _compare_suffixes(batches: Batches, rule: PassageDedupSettings) -> Batches:
    for batch in batches:
        is_repeated, is_later, is_unresolved = _extend_matches(batch, rule)
        matches = [
            _windows_to_spans(batch, is_later, rule, is_later=True),
            _windows_to_spans(batch, is_repeated & ~is_later, rule, is_later=False),
            pa.RecordBatch.from_pylist(
                list(_iter_unresolved_windows(batch, is_unresolved, rule)),
                _MATCH_SCHEMA,
            ),
        ]
        yield from pa.Table.from_batches(matches).group_by(
            _MATCH_SCHEMA.names, use_threads=False
        ).aggregate([]).to_batches()


def _resolve_cross_batch_windows(matches: DataFrame) -> DataFrame:
    """Match unresolved windows across batches. A batch emits only its first occurrence of each, avoiding hot keys."""
    location = struct(*_LOCATION_FIELDS)
    is_resolved = col("open_window").isNull()
    window_spec = Window.partitionBy("open_window", when(is_resolved, location))
    with_bounds_df = matches.withColumns(
        {
            "first": F.min(location).over(window_spec),
            "last": F.max(location).over(window_spec),
        }
    )
    repeated_df = with_bounds_df.where(is_resolved | (col("first") != col("last")))
    return repeated_df.withColumn(
        "is_later", coalesce("is_later", location > col("first"))
    )


def find_repeated_passages(
    documents: DataFrame, rule: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Return, per ``row_key`` with repeats, all ``repeated`` word spans and those that are ``later`` occurrences.

    Word positions are zero-based and ``end`` is exclusive. Repeats within a document also count. Occurrences are
    ordered by ``doc_id``, then text hash, then position. Duplicate rows count as one document. Rows with a null
    ``doc_id``, a null text or fewer than ``min_words`` words are skipped. Long texts are not truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    joined_df, anchors_col = join_as_struct(
        documents, _find_shared_anchors(documents, rule), "inner"
    )
    texts = joined_df.select(
        col("text").cast("binary"), col(anchors_col).alias("finding")
    )
    suffixes = map_arrow_partitions(
        texts, partial(_extract_suffixes, rule=rule), from_arrow_schema(_SUFFIX_SCHEMA)
    )
    partitioned_df = suffixes.repartition(
        get_shuffle_partitions(documents.sparkSession), "bucket"
    )
    # The sort order has no ties, so a retried task produces the same batch boundaries and unresolved windows.
    suffix_array = partitioned_df.sortWithinPartitions("suffix", *_LOCATION_FIELDS)
    matches = map_arrow_partitions(
        suffix_array,
        partial(_compare_suffixes, rule=rule),
        from_arrow_schema(_MATCH_SCHEMA),
    )

    word_span = span(col("position"), col("end"))
    return (
        _resolve_cross_batch_windows(matches)
        .groupBy(struct("doc_id", "text_hash").alias("row_key"))
        .agg(
            merge_spans(collect_set(word_span)).alias("repeated"),
            merge_spans(collect_set(when(col("is_later"), word_span))).alias("later"),
        )
    )


def drop_duplicate_passages(
    documents: DataFrame, passages: DataFrame, report: str | None = None
) -> DataFrame:
    """Remove the ``later`` passages from each row's text.

    If ``report`` is given, the row's ``find_repeated_passages`` result is added as a struct column of that name.
    Words are removed along with their trailing whitespace. Rows with nothing to remove are unchanged.
    """

    def deduplicate_text(doc_passages: Column) -> Column:
        def remove_later_spans(words: Column) -> Column:
            return join_kept_parts(
                words, keep_runs(doc_passages["later"], size(words)), ""
            )

        return when(
            size(doc_passages["later"]) > 0,
            let(
                find_matches(col("text"), rf"\s*+{WORD_PATTERN}\s*+"),
                remove_later_spans,
            ),
        )

    return rewrite_texts(*join_as_struct(documents, passages), deduplicate_text, report)
