"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxsieve.session import run_concurrently
from rxsieve.sources.csv_files import read_csv
from rxsieve.sources.dates import open_parquet, with_declared_dates
from rxsieve.sources.folders import exists, is_folder
from rxsieve.sources.schemas import TABLES, validate_schema


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def _conform_to_schema(
    raw_df: DataFrame, schema: StructType, path: str, allow_extra: bool = True
) -> DataFrame:
    df = with_declared_dates(raw_df, schema)
    validate_schema(df.schema, schema, path, allow_extra=allow_extra)
    return df if df.columns == schema.names else df.select(schema.names)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the ``path`` of each file in a table, with a ``stamp`` built from its size and modification time."""
    listing = _list_files(spark, _resolve_table_path(spark, data_dir, name))
    return listing.select(
        "path", concat_ws("@", "length", unix_millis("modificationTime")).alias("stamp")
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    allow_extra: bool = True,
    files: Sequence[str] = (),
) -> DataFrame:
    """Read the declared columns of ``<name>.parquet``, falling back to ``<name>.csv``.

    Either may be a file or a directory. Dates may be stored as strings or timestamps. ``files`` restricts the read
    to a subset of the paths from ``list_table_files``.
    """
    schema = TABLES[name]
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, list(files) or path, schema, allow_extra=allow_extra)
    reader = (
        spark.read.option("basePath", path)
        if files and is_folder(spark, path)
        else spark.read
    )
    return _conform_to_schema(
        open_parquet(spark, reader, *(files or [path])), schema, path, allow_extra
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory concurrently and return them in the order of ``names``."""
    return list(
        run_concurrently(
            spark, {name: partial(read_table, spark, data_dir, name) for name in names}
        ).values()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> DataFrame:
    """Stream the files of ``<name>.parquet``, oldest first. Accepts the same date types as ``read_table``."""
    schema = TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    has_files = exists(spark, path) and _list_files(spark, path).inputFiles()
    source_schema = (
        open_parquet(spark, spark.read, path).schema if has_files else schema
    )
    # A glob pattern can match a single file; a plain path would have to be a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    # With the default maxFileAge, Spark would skip a copied-in file modified over a week before the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return _conform_to_schema(
        reader.schema(source_schema).parquet(pattern), schema, path
    )


def repartition_to_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores by the unique ``key``. Skip the shuffle if there are already enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or results, inlined in the plan so that reading it starts no Python task."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
