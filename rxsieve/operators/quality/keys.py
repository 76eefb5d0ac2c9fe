"""Key checks for nulls, uniqueness and referential integrity against the master tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.hashing import row_hash
from rxsieve.functions.numeric import any_of
from rxsieve.operators.common.joins import union_all
from rxsieve.sources.tables import create_literal_df


def find_orphan_keys(
    claims: DataFrame, master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find claim foreign keys missing from their master table. ``master_tables`` maps key columns to tables."""
    claim_keys = (
        claims.select(
            explode_variants(
                "key_column", {key: {"key_value": col(key)} for key in master_tables}
            ),
            "service_date",
        )
        .groupBy("key_column", "key_value")
        .agg(
            count("*").alias("claim_count"),
            F.min("service_date").alias("first_service_date"),
            F.max("service_date").alias("last_service_date"),
        )
    )
    master_keys = (
        table.select(lit(key), key).toDF("key_column", "key_value")
        for key, table in master_tables.items()
    )
    return claim_keys.join(union_all(*master_keys), ["key_column", "key_value"], "anti")


def check_key(
    df: DataFrame,
    columns: Sequence[str],
    source_filters: Mapping[str, Column],
    also_filled: Sequence[str] = (),
) -> DataFrame:
    """Count null, distinct and duplicate keys per source, along with duplicates whose content conflicts.

    The first of ``columns`` is the key. Rows are compared by a 64-bit hash of all ``columns``, so only keys and hashes
    are shuffled. ``source_filters`` maps each source to a predicate on ``df``, so overlapping sources share one pass.
    """
    key = columns[0]
    has_null = any_of(isnull(name) for name in (key, *also_filled))
    hashed_df = df.withColumn("_content", row_hash(columns))

    def build_key_aggregates(in_source: Column) -> dict[str, Column]:
        content_hash = when(in_source, col("_content"))
        return {
            "rows": count_if(in_source),
            "nulls": count_if(in_source & has_null),
            "differs": F.min(content_hash) != F.max(content_hash),
        }

    has_key = col(key).isNotNull()
    counts = (
        hashed_df.groupBy(key)
        .agg(
            explode_variants(
                "source_name",
                {
                    name: build_key_aggregates(in_source)
                    for name, in_source in source_filters.items()
                },
            )
        )
        .groupBy("source_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_keys"),
            count_if(has_key & (col("rows") > 0)).alias("distinct_keys"),
            count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
            count_if(has_key & col("differs")).alias("conflicting_keys"),
        )
    )
    sources_df = create_literal_df(
        df.sparkSession, [(name,) for name in source_filters], "source_name string"
    )
    passed = (col("null_keys") == 0) & (col("repeated_keys") == 0)
    return (
        sources_df.join(counts, "source_name", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )
