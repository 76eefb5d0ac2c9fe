"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before the similarity search, and only fingerprints are shuffled to find the groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, row_number, struct

from rxsieve.llm.batches import map_batches
from rxsieve.llm.corpus import row_key, text_or_empty, unique_column_name
from rxsieve.llm.vantage_trees import find_spanning_links
from rxsieve.operators.common.components import find_component_roots
from rxsieve.operators.common.joins import join_lookup
from rxsieve.sources.folders import materialize

SHINGLES_PER_STEP = 32_768

_ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Documents match if their 64-bit fingerprints are within Hamming distance ``max_distance``."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_size, len(words)))),
            strict=False,
        ),
    )


def compute_fingerprint(
    text: bytes, settings: SimHashSettings = SimHashSettings()
) -> int:
    """Return the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """
    hashes = map(
        xxhash.xxh64_intdigest,
        _iter_shingles(text, settings.shingle_words),
        repeat(settings.seed),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _fingerprint_batch(
    batch: pa.RecordBatch, settings: SimHashSettings
) -> pa.RecordBatch:
    fingerprints = pa.array(
        [compute_fingerprint(text, settings) for text in batch["text"].to_pylist()],
        pa.int64(),
    )
    return pa.record_batch({"row_key": batch["row_key"], "fingerprint": fingerprints})


def fingerprint_to_hex(fingerprints: Column | str) -> Column:
    """Format each fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprints)), 16, "0")


def _fingerprint_documents(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    texts = documents.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    schema = f"row_key {_ROW_KEY_TYPE}, fingerprint long"
    return map_batches(texts, partial(_fingerprint_batch, settings=settings), schema)


def _find_components(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's component ``root``, and each root's representative row key (``leader``)."""
    sort_key = struct(col("row_key.doc_id").isNull().alias("has_no_id"), "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_links(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    roots = find_component_roots(edges, "low", "high").withColumnRenamed(
        "node", "fingerprint"
    )
    components = materialize(
        join_lookup(distinct_fingerprints, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    return components, components.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader")
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. Rows with a null ``doc_id`` are grouped too, but ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(_fingerprint_documents(documents, settings))
    components, representatives = _find_components(fingerprints, settings.max_distance)
    joined_df = join_lookup(
        fingerprints,
        join_lookup(components, representatives, "root", "inner"),
        "fingerprint",
        "inner",
    )
    return joined_df.select(
        "row_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties between equal ids are broken deterministically by row content.
    """
    key_col = unique_column_name(documents, "row_key")
    row_number_col = unique_column_name(documents, "copy")
    _, representatives = _find_components(
        _fingerprint_documents(documents, settings), settings.max_distance
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct("*").dropFields("text").cast("string")
    )
    # Cast to the exact type of the representatives' keys so the window and the join share one shuffle of the texts.
    ranked_df = documents.withColumn(key_col, row_key().cast(_ROW_KEY_TYPE)).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    return (
        ranked_df.filter(col(row_number_col) == 1)
        .join(representatives.select(col("leader").alias(key_col)), key_col)
        .drop(key_col, row_number_col)
    )
