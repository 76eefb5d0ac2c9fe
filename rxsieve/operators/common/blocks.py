"""Joins that shuffle wide rows as compressed columnar blocks.

Spark's shuffle format is row-oriented and compresses values that repeat across rows poorly. The same rows take a
fraction of the space as small Parquet blocks. Rows are hash-partitioned into groups, Spark co-locates each group's
blocks, and a task joins them with Arrow.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxsieve.operators.common.joins import union_all
from rxsieve.sources.folders import COMPRESSION

# Target and maximum group sizes. Each task holds one group in memory.
ROWS_PER_GROUP = 500_000
MAX_ROWS_PER_GROUP = 1_500_000

# Bytes of rows to buffer before partitioning them into blocks.
BYTES_PER_FLUSH = 128 << 20

ROWS_PER_BATCH = 10_000

_BLOCK_SCHEMA = "_group int, side int, block binary"


def _group_id(key: str, groups: int) -> Column:
    return pmod(xxhash64(key), lit(groups)).cast("int").alias("_group")


def choose_group_count(
    key_counts: DataFrame, key: str, size: Column | str
) -> int | None:
    """Return the number of hash groups for ``key`` given the row counts in ``size``, or None if a group is too large."""
    cores = key_counts.sparkSession.sparkContext.defaultParallelism
    groups = cores * math.ceil(
        (key_counts.agg(F.sum(size)).first()[0] or 1) / ROWS_PER_GROUP / cores
    )
    (max_size,) = (
        key_counts.groupBy(_group_id(key, groups))
        .agg(F.sum(size).alias("rows"))
        .agg(F.max("rows"))
        .first()
    )
    return groups if (max_size or 0) <= MAX_ROWS_PER_GROUP else None


def _partition_into_blocks(
    batches: list[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    rows = pa.concat_batches(batches)
    group_ids = rows["_group"].to_numpy()
    rows = rows.drop_columns("_group")
    order = np.argsort(group_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        block = pa.BufferOutputStream()
        group_rows = pa.table(rows.take(indices))
        pq.write_table(
            group_rows,
            block,
            compression=COMPRESSION,
            write_statistics=False,
            store_schema=False,
        )
        block_keys = {
            "_group": group_ids[indices[:1]],
            "side": np.array([side], np.int32),
        }
        yield pa.record_batch(block_keys | {"block": [block.getvalue().to_pybytes()]})


def _pack_blocks(rows: DataFrame, key: str, groups: int, side: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= BYTES_PER_FLUSH:
                yield from _partition_into_blocks(buffer, side)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _partition_into_blocks(buffer, side)

    return rows.select("*", _group_id(key, groups)).mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def _unpack_blocks(blocks: pa.Table, side: int, schema: pa.Schema) -> pa.Table:
    side_blocks = blocks["block"].filter(pc.equal(blocks["side"], side))
    parts = [
        pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)
        for block in side_blocks
    ]
    return (
        pa.concat_tables(parts).cast(schema).combine_chunks()
        if parts
        else schema.empty_table()
    )


def _encode_join_keys(
    rows: pa.Table, table: pa.Table, keys: Sequence[str]
) -> list[np.ndarray]:
    """Dictionary-encode both sides' join keys, including nulls, as integers. Keys in ``table`` get the lowest codes."""
    codes = np.zeros(len(table) + len(rows), np.int64)
    for key in keys:
        values = pa.concat_arrays(
            [side[key].combine_chunks() for side in (table, rows)]
        )
        encoded = values.dictionary_encode(null_encoding="encode")
        combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        codes = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return np.split(codes, [len(table)])[::-1]


def _left_join_group(
    rows: pa.Table, tables: Sequence[tuple[pa.Table, Sequence[str]]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Left-join one group to ``tables``. Join on row indices only, then assemble the wide rows batch by batch."""
    matches = pa.table({"row": np.arange(len(rows))})
    index_cols = [f"entry_{i}" for i in range(len(tables))]
    for index_col, (table, keys) in zip(index_cols, tables, strict=True):
        left_codes, right_codes = _encode_join_keys(rows, table, keys)
        left = matches.append_column(
            "key", pa.array(left_codes[matches["row"].to_numpy()])
        )
        right = pa.table({"key": right_codes, index_col: np.arange(len(table))})
        matches = left.join(
            right, "key", join_type="left outer", use_threads=False
        ).drop_columns("key")
    sides = {
        "row": rows,
        **dict(
            zip(
                index_cols,
                (table.drop_columns(keys) for table, keys in tables),
                strict=True,
            )
        ),
    }
    for batch in matches.sort_by(
        [(name, "ascending") for name in (*index_cols, "row")]
    ).to_batches(ROWS_PER_BATCH):
        columns = [
            column
            for name, side in sides.items()
            for column in side.take(batch[name]).columns
        ]
        yield from pa.table(columns, schema=schema).to_batches()


def lookup_in_blocks(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    shared_key: str,
    groups: int,
) -> DataFrame:
    """Like ``join_lookup`` for several ``tables``, each on its own string or integer keys, shuffling ``rows`` once.

    Every table's keys must include ``shared_key``, and ``groups`` comes from ``choose_group_count`` for that key.
    Rows that match the same lookup rows are adjacent in the output. Every column is shuffled, so drop unused ones first.
    """
    sides = [rows, *(table for table, _ in tables)]
    join_keys = [list(keys) for _, keys in tables]
    lookup_fields = (
        field
        for table, keys in tables
        for field in table.schema
        if field.name not in keys
    )
    output_schema = StructType([*rows.schema, *lookup_fields]).toNullable()
    *side_schemas, arrow_schema = (
        to_arrow_schema(schema.toNullable())
        for schema in (*(side.schema for side in sides), output_schema)
    )

    def join_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(list(batches))
        left, *lookup_tables = (
            _unpack_blocks(blocks, side, schema)
            for side, schema in enumerate(side_schemas)
        )
        yield from _left_join_group(
            left, list(zip(lookup_tables, join_keys, strict=True)), arrow_schema
        )

    blocks = union_all(
        *(
            _pack_blocks(table, shared_key, groups, side)
            for side, table in enumerate(sides)
        )
    )
    # Partition by group ID directly. Hashing it again would put several groups in one task and leave others empty.
    return (
        blocks.repartitionById(groups, "_group")
        .groupBy("_group")
        .applyInArrow(join_group, output_schema)
    )
