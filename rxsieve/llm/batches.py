"""Helpers for processing Arrow batches inside tasks, with memory usage independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since text uses far more memory once split."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, limiting the batch size and skipping empty batches."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: iter(func(batch for batch in batches if batch.num_rows)), schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to one batch at a time using ``map_arrow_partitions``."""
    return map_arrow_partitions(df, lambda batches: map(func, batches), schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists_of(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_token_ids(offsets: np.ndarray, token_ids: np.ndarray) -> pa.BinaryArray:
    """Split ``token_ids`` at ``offsets`` and serialize each segment as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive segments totalling at most ``max_size``. Larger segments are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def run_start_mask(values: pa.Array) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    return np.concatenate(
        [[True], pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)]
    )
