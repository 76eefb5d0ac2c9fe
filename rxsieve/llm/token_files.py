"""Store a corpus on shared storage as one stream of token ids, in patched frame-of-reference (PFOR) blocks.

The stream is split into segments at document boundaries. A segment holds its blocks, an index of block offsets, and
the ids and lengths of its documents. Segments are stored as rows of uncompressed Parquet files, so Spark can commit
them safely on any file system and skip those a reader does not need. Each task writes one part of the stream. The
manifest is written last and records each part's start offset.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rxsieve.llm.batches import (
    Batches,
    iter_chunk_ranges,
    pack_token_ids,
    lists_of,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.llm.corpus import select_ids_and_texts
from rxsieve.llm.patched_blocks import (
    BLOCK_SIZE,
    WIDTH_PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from rxsieve.llm.tokenizing import TextEncoder
from rxsieve.sources.folders import read_json, write_json_atomic
from rxsieve.sources.tables import create_literal_df

FORMAT_VERSION = "patched-blocks-1"
SEGMENT_TOKENS = 128 * 1024
ROW_GROUP_BYTES = 32 << 20

SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.binary(),
        "blocks": pa.binary(),
    }
)


def _encode_partition(
    batches: Batches, encoder: TextEncoder, percentile: float
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        offsets, token_ids = encoder.encode(batch["text"])
        for start, end in iter_chunk_ranges(offsets, SEGMENT_TOKENS):
            blocks, block_starts = encode_blocks(
                token_ids[offsets[start] : offsets[end]], percentile
            )
            wrap_in_list = partial(lists_of, np.array([0, end - start]))
            segment = {
                "part": [partition_id],
                "start_in_part": [tokens_written + offsets[start]],
                "n_tokens": [offsets[end] - offsets[start]],
                "doc_ids": wrap_in_list(batch["doc_id"][start:end]),
                "doc_lengths": wrap_in_list(np.diff(offsets[start : end + 1])),
                "block_starts": [block_starts.astype("<u4").tobytes()],
                "blocks": [blocks.tobytes()],
            }
            yield pa.record_batch(segment, schema=SEGMENT_SCHEMA)
        tokens_written += len(token_ids)


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


def write_token_files(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    percentile: float = WIDTH_PERCENTILE,
) -> None:
    """Tokenize each text in full and write the token ids in ascending ``doc_id`` order to a new ``folder``.

    A null or empty text produces only the end token. Rows with a null ``doc_id`` come first. Rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored, and empty input writes an empty stream.
    """
    spark = documents.sparkSession
    # Including the source partition id lets even identical rows spread across several output partitions.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    partitioned_df = (
        select_ids_and_texts(documents)
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text_hash")
    encode = partial(_encode_partition, encoder=encoder, percentile=percentile)
    segments = map_arrow_partitions(
        sorted_df, encode, from_arrow_schema(SEGMENT_SCHEMA)
    )
    segments.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        f"{folder}/segments", compression="none"
    )

    part_sizes = sorted(
        _read_segments(spark, folder).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    *starts, total_tokens = accumulate(
        (n_tokens for _, n_tokens in part_sizes), initial=0
    )
    part_starts = [
        (part, start) for (part, _), start in zip(part_sizes, starts, strict=True)
    ]
    manifest = {
        "format": FORMAT_VERSION,
        "end_id": encoder.end_id,
        "n_tokens": total_tokens,
        "part_starts": part_starts,
    }
    write_json_atomic(spark, f"{folder}/manifest.json", manifest)


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments and add each one's global ``start`` offset in the stream.

    There is only one part per write task, so the part offsets are small enough to broadcast.
    """
    manifest = read_json(spark, f"{folder}/manifest.json")
    if manifest["format"] != FORMAT_VERSION:
        raise ValueError(
            f"{folder} has the format {manifest['format']}, not {FORMAT_VERSION}"
        )
    part_offsets = create_literal_df(
        spark, manifest["part_starts"], "part int, part_start long"
    )
    joined_df = _read_segments(spark, folder).join(broadcast(part_offsets), "part")
    return joined_df.withColumn("start", col("part_start") + col("start_in_part"))


def _iter_segments(batches: Batches) -> Iterator[dict]:
    return (segment for batch in batches for segment in batch.to_pylist())


def _decode_id_range(segment: dict, start: int, end: int) -> np.ndarray:
    """Return a segment's token ids in ``[start, end)``, decoding only the blocks that contain them."""
    block_starts = np.frombuffer(segment["block_starts"], "<u4")[
        start // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 1
    ]
    token_ids = decode_blocks(
        np.frombuffer(segment["blocks"], np.uint8), block_starts.astype(np.int64)
    )
    return token_ids[start % BLOCK_SIZE :][: end - start]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with its ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``id_bytes``."""

    def decode(batches: Batches) -> Batches:
        for segment in _iter_segments(batches):
            offsets = lengths_to_offsets(segment["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "id_bytes": pack_token_ids(
                        offsets, _decode_id_range(segment, 0, segment["n_tokens"])
                    ),
                }
            )

    schema = "doc_id long, start long, n_tokens long, id_bytes binary"
    return map_arrow_partitions(
        _read_segments_with_offsets(spark, folder), decode, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in ``[start, end)`` as contiguous chunks of ``id_bytes``, each with its ``start`` offset."""

    def decode(batches: Batches) -> Batches:
        for segment in _iter_segments(batches):
            local_start = max(start - segment["start"], 0)
            token_ids = _decode_id_range(
                segment, local_start, min(end - segment["start"], segment["n_tokens"])
            )
            yield pa.record_batch(
                {
                    "start": [segment["start"] + local_start],
                    "id_bytes": [token_ids.astype("<u4").tobytes()],
                }
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    segments = _read_segments_with_offsets(spark, folder).where(overlaps_range)
    # Computing these bounds reads only the small columns, and predicate pushdown then skips all other parts' blocks.
    first_part, last_part = segments.agg(F.min("part"), F.max("part")).first()
    pruned_segments = segments.where(col("part").between(first_part, last_part))
    return map_arrow_partitions(pruned_segments, decode, "start long, id_bytes binary")
