"""Sharded keyed state: each state row holds the fills of many member-drug keys.

Spark calls Python once per state row, and that overhead far exceeds the cost of processing one member's few fills.
Each shard is processed with vectorized column operations instead.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from rxsieve.operators.signals.refills import MEMBER_DRUG_KEYS
from rxsieve.sources.folders import exists, read_json, size_in_bytes, write_json_atomic

MIN_SHARDS = 64
CLAIM_BYTES_PER_SHARD = 2**20

FILL_ARROW_SCHEMA = pa.schema(
    {
        "member_id": "string",
        "ndc": "string",
        "day": "int64",
        "claim_id": "string",
        "days_supply": "int32",
    }
)


def resolve_shard_count(
    spark: SparkSession, data_dir: str, folder: str, requested_shards: int | None = None
) -> int:
    """Return the shard count of the stream in ``folder``.

    The count is fixed on the first run, from ``requested_shards`` or else from the size of the claim files.
    """
    path = f"{folder}/shards.json"
    if not exists(spark, path):
        if exists(spark, f"{folder}/checkpoint"):
            raise ValueError(
                f"the state in {folder} is not sharded; start the stream in a new folder"
            )
        sources = (f"{data_dir}/claims.{extension}" for extension in ("parquet", "csv"))
        total_bytes = sum(
            size_in_bytes(spark, source) for source in sources if exists(spark, source)
        )
        write_json_atomic(
            spark,
            path,
            requested_shards or max(MIN_SHARDS, total_bytes // CLAIM_BYTES_PER_SHARD),
        )
    num_shards = read_json(spark, path)
    if requested_shards and requested_shards != num_shards:
        raise ValueError(f"the stream in {folder} began with {num_shards} shards")
    return num_shards


def shard_id_expr(num_shards: int) -> Column:
    """Return an expression that hashes a row's member-drug key to a shard id."""
    return pmod(xxhash64(*MEMBER_DRUG_KEYS), lit(num_shards))


def to_arrow_table(pdf: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    """Convert the columns in ``schema`` to an Arrow table, with missing values as nulls."""
    return pa.table([pa.array(pdf[field.name], field.type) for field in schema], schema)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes for the state store."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def sort_fills(fills: pa.Table) -> pa.Table:
    """Sort fills by member, drug, day, claim id and days of supply. The sort is stable."""
    return fills.combine_chunks().sort_by(
        [(name, "ascending") for name in FILL_ARROW_SCHEMA.names],
        null_placement="at_start",
    )


def equals_next_row(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the rows that match the next row on ``columns``, using null-safe equality."""
    mask = np.arange(table.num_rows) < table.num_rows - 1
    for column in columns:
        current = table[column][:-1]
        following = table[column][1:]
        mask[:-1] &= pc.coalesce(
            pc.equal(current, following),
            pc.and_(current.is_null(), following.is_null()),
        ).to_numpy()
    return mask
