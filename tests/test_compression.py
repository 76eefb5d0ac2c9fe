"""Tests that the widest tables are written with zstd compression."""

from pyspark.sql.functions import col

from rxsieve.plans.explanations import explain_all_claims
from rxsieve.sources.versions import Version


def test_explanation_cache_is_compressed(spark, empty_dir, tmp_path):
    files = explain_all_claims(spark, empty_dir, str(tmp_path)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_partitioned_tables_are_compressed(spark, tmp_path):
    files = (
        Version(str(tmp_path), 1)
        .store_partitioned(spark.range(4), "rows", half=col("id") % 2)
        .inputFiles()
    )
    assert files and all(name.endswith(".zstd.parquet") for name in files)
