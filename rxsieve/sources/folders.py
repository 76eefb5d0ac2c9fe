"""File system utilities for folders, small files and Parquet tables on shared cluster storage."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rxsieve.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stored features are mostly doubles, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

# A Parquet page is the minimum that a lookup in a clustered table has to read.
ROWS_PER_PAGE = 1000

# Size each row group's Bloom filter adaptively to its key count, up to a maximum.
BLOOM_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 8 << 20,
}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, to support any URI scheme that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a new, small JSON file."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    staging_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that is deleted on application exit. Its path must be new and unique."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on application exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            _create_temp_folder(
                spark, f"{tempfile.gettempdir()}/rxsieve-{uuid.uuid4().hex}"
            )
        )
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/rxsieve"


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` exits, or otherwise on application exit."""
    folder = _create_temp_folder(spark, unique_folder_path(spark, "scratch"))
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Data needed later must be written elsewhere."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_atomic(rows: DataFrame, path: str, staging_dir: str) -> None:
    """Atomically write a new Parquet table by staging it under ``staging_dir`` and renaming it to ``path``."""
    fs, target_path = _resolve_hadoop_path(rows.sparkSession, path)
    _, staging_path = _resolve_hadoop_path(
        rows.sparkSession, f"{staging_dir}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(staging_path.toString())
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(staging_path, target_path)
    ):
        raise FileExistsError(path)


def write_clustered(
    rows: DataFrame,
    path: str,
    *order: Column | str,
    bloom: str | None = None,
    folders: Sequence[str] = (),
) -> None:
    """Write a new Parquet table sorted by ``order``, with small pages to enable data skipping on key lookups.

    ``bloom`` names a column to add a Bloom filter on, so that lookups of absent values read almost no pages.
    ``folders`` names the partition columns, which must be the leading columns of ``order``.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    bloom_options = (
        {f"parquet.bloom.filter.enabled#{bloom}": True, **BLOOM_OPTIONS}
        if bloom
        else {}
    )
    writer = sorted_df.write.partitionBy(*folders).options(**bloom_options)
    writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)


def write_tables_concurrently(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, each to a subfolder of ``folder`` named after the table."""

    def build_and_write(name: str) -> DataFrame:
        return write_and_reload(builders[name](), f"{folder}/{name}")

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in builders}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table, so that they are computed once for multiple consumers.

    Like a checkpoint, a scratch table survives executor loss and truncates the lineage. Unlike a checkpoint,
    it is columnar, so each consumer scans only the columns it needs, and the optimizer knows its actual size.
    """
    return write_and_reload(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")
