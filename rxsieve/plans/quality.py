"""Data quality checks for raw tables, features and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from rxsieve.operators.common.joins import union_all
from rxsieve.operators.quality import derived, keys, raw
from rxsieve.plans.inputs import read_features, read_scored
from rxsieve.sources import feed
from rxsieve.sources.tables import read_table, read_tables

MASTER_TABLES = {
    "member_id": "members",
    "prescriber_id": "prescribers",
    "pharmacy_id": "pharmacies",
    "ndc": "drug_reference",
}


def validate_dataset(
    spark: SparkSession, data_dir: str, plan_year: int = raw.PLAN_YEAR
) -> DataFrame:
    """Check a raw dataset for integrity errors and implausible distributions."""
    tables = read_tables(
        spark, data_dir, "claims", "pharmacies", "prescribers", "members"
    )
    return raw.validate_dataset(*tables, plan_year)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member, prescriber, pharmacy and drug foreign keys in claims that are missing from their master tables."""
    master_tables = {
        key: read_table(spark, data_dir, name) for key, name in MASTER_TABLES.items()
    }
    return keys.find_orphan_keys(read_table(spark, data_dir, "claims"), master_tables)


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key completeness and uniqueness in each raw table, and in claims with the feed appended."""
    claims, feed_lines = read_tables(spark, data_dir, "claims", "claim_feed")
    feed_claims = feed.get_accepted_claims(feed.parse_feed(feed_lines))
    combined_claims = claims.unionByName(feed_claims, allowMissingColumns=True)
    source_filters = {"claims": isnull("source_line_id"), "claims_and_feed": lit(True)}
    master_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("pharmacies", "prescribers", "members")
    }
    return union_all(
        keys.check_key(
            combined_claims,
            claims.columns,
            source_filters,
            also_filled=list(MASTER_TABLES),
        ),
        *(
            keys.check_key(table, table.columns, {name: lit(True)})
            for name, table in master_tables.items()
        ),
    )


def raw_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check value ranges, allowed values, cost arithmetic and label rules. Schemas are validated on read."""
    return raw.check_values(
        *read_tables(spark, data_dir, "claims", "members", "pharmacies")
    )


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feature table for invalid values, nulls in critical inputs, and missing rows or labels."""
    return derived.check_features(
        read_features(spark, data_dir), read_table(spark, data_dir, "claims")
    )


def score_checks(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Check for invalid scores, flags and risk tiers. Unlike the release gate, this does not require labels."""
    return derived.check_scores(read_scored(spark, data_dir, scores_dir))


def score_release_gate(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Check that a scored table meets the score ranges and minimum model quality required for release."""
    return derived.check_release_readiness(read_scored(spark, data_dir, scores_dir))
