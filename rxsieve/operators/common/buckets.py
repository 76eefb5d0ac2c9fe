"""A hash-bucketed table that supports key lookups without listing, opening or reading unrelated files.

Sorting alone enables page skipping, but a scan would still have to open every file. Rows are therefore partitioned
into directories by key hash, and a lookup reads only the directories for its keys. Within a bucket, rows are sorted
into small pages with Bloom filters. A bucket with a hot key simply has more files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rxsieve.operators.common.joins import MAX_NAMED_KEYS, isin_null_safe, join_lookup
from rxsieve.sources.folders import (
    list_names,
    read_json,
    write_clustered,
    write_json_atomic,
)

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000


def _bucket_id(key: str, count: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(count)).alias("_bucket")


@dataclass(frozen=True)
class BucketedTable:
    """A table in ``folder``, hash-partitioned by ``key`` into ``count`` buckets. ``empty`` lists those with no rows."""

    spark: SparkSession
    folder: str
    key: str
    schema: str
    count: int
    empty: list[int]

    @staticmethod
    def write(rows: DataFrame, folder: str, key: str, *sort_cols: str) -> None:
        """Write materialized ``rows`` to a new folder. Each key's rows are sorted and split into files by ``sort_cols``."""
        spark = rows.sparkSession
        count = min(rows.count() // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
        bucketed = rows.select("*", _bucket_id(key, count))
        path = f"{folder}/rows"
        write_clustered(
            bucketed, path, "_bucket", key, *sort_cols, bloom=key, folders=["_bucket"]
        )
        written_names = set(list_names(spark, path))
        empty = [
            bucket_id
            for bucket_id in range(count)
            if f"_bucket={bucket_id}" not in written_names
        ]
        layout = {
            "key": key,
            "schema": rows.schema.toNullable().toDDL(),
            "count": count,
            "empty": empty,
        }
        write_json_atomic(spark, f"{folder}/layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BucketedTable":
        """Load the metadata of a table saved by ``write``, without accessing its data files."""
        return cls(spark, folder, **read_json(spark, f"{folder}/layout.json"))

    def all_rows(self) -> DataFrame:
        """Read the whole table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.folder}/rows")
            .drop("_bucket")
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the materialized ``keys_df``. Small key sets read only the matching pages."""
        distinct_keys = keys_df.select(
            self.key, _bucket_id(self.key, self.count)
        ).distinct()
        bucket_by_key = dict(distinct_keys.limit(MAX_NAMED_KEYS + 1).collect())
        if len(bucket_by_key) <= MAX_NAMED_KEYS:
            return self._buckets(set(bucket_by_key.values())).filter(
                isin_null_safe(self.key, bucket_by_key)
            )
        bucket_ids = {
            bucket_id
            for (bucket_id,) in distinct_keys.select("_bucket").distinct().collect()
        }
        return join_lookup(
            self._buckets(bucket_ids), distinct_keys.drop("_bucket"), self.key, "semi"
        )

    def _buckets(self, bucket_ids: set[int]) -> DataFrame:
        paths = (
            f"{self.folder}/rows/_bucket={bucket_id}"
            for bucket_id in sorted(bucket_ids.difference(self.empty))
        )
        return self.spark.read.schema(self.schema).parquet(*paths)
