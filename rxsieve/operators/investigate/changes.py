"""Upsert deliveries of new and corrected claims and track the resulting alert changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, when

from rxsieve.operators.common.joins import bloom_prefilter
from rxsieve.operators.common.ranks import top_per_group
from rxsieve.operators.models.ensemble import is_flagged
from rxsieve.sources.folders import materialize


def latest_versions(claims: DataFrame) -> DataFrame:
    """Deduplicate claims, keeping the version with the highest ``source_line_id`` regardless of arrival order."""
    return top_per_group(
        claims, ["claim_id"], [desc_nulls_last("source_line_id")], 1, "rank"
    ).drop("rank")


def upsert_delivery(claims: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert ``delivered``, the materialized output of ``latest_versions``, into ``claims``.

    A Bloom filter limits the join to claims that may have been replaced. The join is materialized so it runs only once.
    """
    false_positives = bloom_prefilter(claims, delivered, "claim_id").join(
        delivered, "claim_id", "anti"
    )
    merged = materialize(false_positives.unionByName(delivered.select(claims.columns)))
    return bloom_prefilter(claims, delivered, "claim_id", "anti").unionByName(merged)


def compute_alert_changes(
    before: DataFrame, after: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return the origin, previous and current scores, and alert change for each claim scored ``after`` a delivery."""
    previous = before.select(
        "claim_id",
        col("ensemble_score").alias("previous_score"),
        col("risk_tier").alias("previous_tier"),
        is_flagged().alias("was_flagged"),
    )
    is_new = col("was_flagged").isNull()
    is_delivered = col("source_line_id").isNotNull()
    origin = when(is_new, "new").when(is_delivered, "replaced").otherwise("untouched")
    was_flagged = col("was_flagged").eqNullSafe(True)
    change = (
        when(was_flagged & is_flagged(), "kept")
        .when(was_flagged, "withdrawn")
        .when(is_flagged(), "raised")
    )
    return (
        after.join(previous, "claim_id", "left")
        .join(delivered.select("claim_id", "source_line_id"), "claim_id", "left")
        .select(
            "claim_id",
            "source_line_id",
            origin.alias("origin"),
            "previous_score",
            "previous_tier",
            "ensemble_score",
            "risk_tier",
            change.otherwise("none").alias("alert_change"),
        )
    )
