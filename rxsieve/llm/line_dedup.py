"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and licence notices.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a line's
first occurrence starts its run of equal hashes and even the most frequent line is spread over many tasks. A single
streaming pass finds the duplicates; the result for each document is a run-length encoded bitmap rather than text.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    btrim,
    col,
    collect_set,
    count_distinct,
    desc,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from rxsieve.llm.batches import map_batches, run_start_mask
from rxsieve.llm.corpus import (
    ASCII_WHITESPACE,
    join_as_struct,
    rewrite_texts,
    row_key,
    text_or_empty,
)
from rxsieve.llm.expressions import (
    total_span_length,
    join_kept_parts,
    keep_runs,
    merge_spans,
    span,
)
from rxsieve.operators.common.joins import join_lookup, union_all
from rxsieve.sources.folders import materialize

_OCCURRENCE_SCHEMA = (
    "doc_id long, text_hash long, n_lines int, position int, line_hash binary"
)


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings that determine which lines are dropped as duplicates.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least ``min_length`` code
    points that appears in ``min_documents`` or more documents is kept only in the document with the smallest id,
    or the largest if ``keep_largest_id`` is set.
    """

    min_length: int = 20
    min_documents: int = 3
    keep_largest_id: bool = False


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _explode_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line, with a 128-bit ``line_hash`` that is null for lines exempt from deduplication."""
    stripped = btrim("line", lit(ASCII_WHITESPACE))
    digest = sha2(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase), 256
    )
    is_eligible = col("doc_id").isNotNull() & (length(stripped) >= min_length)
    return (
        documents.select(row_key().alias("key"), _split_lines().alias("lines"))
        .select("key.*", size("lines").alias("n_lines"), "lines")
        .select(
            "doc_id",
            "text_hash",
            "n_lines",
            posexplode_outer("lines").alias("position", "line"),
        )
        .withColumn("line_hash", when(is_eligible, unhex(substring(digest, 1, 32))))
        .drop("line")
    )


def _find_duplicates_in_batch(
    batch: pa.RecordBatch, min_documents: int
) -> pa.RecordBatch:
    """Return the duplicates in a sorted batch of occurrences, plus its first and last runs.

    Those two runs may continue in adjacent batches, so they are returned in full and flagged ``is_open``.
    """
    doc_ids = batch["doc_id"].to_numpy()
    is_run_start = run_start_mask(batch["line_hash"])
    run_ids = np.cumsum(is_run_start) - 1
    doc_counts = np.bincount(
        run_ids, weights=is_run_start | run_start_mask(batch["doc_id"])
    )
    is_duplicate = (doc_counts[run_ids] >= min_documents) & (
        doc_ids != doc_ids[is_run_start][run_ids]
    )
    is_open = (run_ids == 0) | (run_ids == run_ids[-1])
    return batch.append_column("is_open", pa.array(is_open)).filter(
        is_duplicate | is_open
    )


def _find_lines_to_drop(occurrences: DataFrame, rule: LineDedupSettings) -> DataFrame:
    """Return the occurrences to drop. The few runs that cross a batch boundary are resolved by partial aggregation."""
    sort_fn, first_id = (desc, F.max) if rule.keep_largest_id else (asc, F.min)
    order = ["line_hash", sort_fn("doc_id"), "position"]
    ordered = (
        occurrences.filter(col("line_hash").isNotNull())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    find_duplicates = partial(
        _find_duplicates_in_batch, min_documents=rule.min_documents
    )
    flagged = materialize(
        map_batches(ordered, find_duplicates, f"{_OCCURRENCE_SCHEMA}, is_open boolean")
    )

    open_runs = flagged.filter("is_open")
    line_stats = open_runs.groupBy("line_hash").agg(
        count_distinct("doc_id").alias("holders"), first_id("doc_id").alias("keeper")
    )
    resolved = join_lookup(
        open_runs,
        line_stats.filter(col("holders") >= rule.min_documents),
        "line_hash",
        "inner",
    )
    dropped = union_all(
        flagged.filter("NOT is_open"),
        resolved.filter("doc_id != keeper").select(flagged.columns),
    )
    return dropped.drop("is_open")


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and the run-length encoded bitmap ``keep_runs`` for each ``row_key``.

    ``keep_runs`` holds alternating counts of kept and dropped lines. Null or empty text counts as one empty line.
    Rows with the same ``doc_id`` count as one document, so a line repeated only within them is kept. Rows with a
    null ``doc_id`` are not counted and keep all their lines. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    occurrences = materialize(_explode_line_occurrences(documents, rule.min_length))
    dropped = _find_lines_to_drop(occurrences, rule).withColumn(
        "span", span(col("position"), col("position") + 1)
    )
    all_documents = occurrences.filter(col("position") == 0).withColumn(
        "span", lit(None)
    )
    return (
        union_all(dropped, all_documents)
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(merge_spans(collect_set("span")).alias("spans"))
        .select(
            struct("doc_id", "text_hash").alias("row_key"),
            col("n_lines").cast("long"),
            total_span_length(col("spans")).alias("n_dropped"),
            keep_runs(col("spans"), col("n_lines")).alias("keep_runs"),
        )
    )


def apply_keep_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, report: str | None = None
) -> DataFrame:
    """Remove the dropped lines from each row of ``documents``, optionally adding its bitmap as the struct ``report``.

    Rows with no dropped lines are unchanged, including those with null text. If every line is dropped, the text
    becomes an empty string.
    """

    def join_kept_lines(bitmap: Column) -> Column:
        return when(
            bitmap["n_dropped"] > 0,
            join_kept_parts(_split_lines(), bitmap["keep_runs"], "\n"),
        )

    return rewrite_texts(*join_as_struct(documents, bitmaps), join_kept_lines, report)
