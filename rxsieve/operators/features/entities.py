"""Behaviour profiles of prescribers and pharmacies.

``links`` holds materialized totals at the (prescriber, pharmacy, member) grain or finer. Distinct partners and
members are counted as rows of a rolled-up table, so no aggregation buffer has to hold a set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit

from rxsieve.functions.numeric import money_sum
from rxsieve.operators.common.peers import with_peer_zscore
from rxsieve.operators.common.ranks import exact_quantile_by_size
from rxsieve.operators.features.totals import PAIR_KEYS, mean_per_claim, roll_up
from rxsieve.sources.folders import materialize

PRESCRIBER_FEATURES = (
    "presc_total_claims",
    "presc_unique_members",
    "presc_unique_pharmacies",
    "presc_avg_cost",
    "presc_total_cost",
    "presc_avg_quantity",
    "presc_median_cost",
    "presc_controlled_count",
    "presc_controlled_ratio",
    "presc_top_pharmacy_pct",
    "presc_avg_mme_per_patient",
    "presc_weekend_ratio",
    "presc_after_hours_ratio",
    "specialty",
    "presc_cost_peer_zscore",
    "presc_claims_per_member",
)

PHARMACY_FEATURES = (
    "pharm_total_claims",
    "pharm_unique_prescribers",
    "pharm_unique_members",
    "pharm_avg_cost",
    "pharm_total_cost",
    "pharm_median_cost",
    "pharm_avg_quantity",
    "pharm_controlled_count",
    "pharm_controlled_ratio",
    "pharm_reversal_rate",
    "pharm_rejection_rate",
    "pharm_brand_ratio",
    "pharm_after_hours_ratio",
    "pharm_top_prescriber_pct",
    "pharmacy_type",
    "state",
    "pharm_cost_peer_zscore",
    "pharm_volume_peer_zscore",
    "pharm_claims_per_member",
)


def _common_aggregates(prefix: str) -> list[Column]:
    return [
        F.sum("claims").alias(f"{prefix}_total_claims"),
        money_sum("cost").alias(f"{prefix}_total_cost"),
        mean_per_claim(money_sum("cost")).alias(f"{prefix}_avg_cost"),
        mean_per_claim(F.sum("units")).alias(f"{prefix}_avg_quantity"),
        F.sum("controlled").alias(f"{prefix}_controlled_count"),
        mean_per_claim(F.sum("controlled")).alias(f"{prefix}_controlled_ratio"),
        mean_per_claim(F.sum("after_hours")).alias(f"{prefix}_after_hours_ratio"),
    ]


def build_prescriber_profiles(links: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Compute ``PRESCRIBER_FEATURES`` per prescriber with claims, except the median, which needs claim-level data."""
    totals = (
        roll_up(links, PAIR_KEYS)
        .groupBy("prescriber_id")
        .agg(
            *_common_aggregates("presc"),
            count("*").alias("presc_unique_pharmacies"),
            mean_per_claim(F.max("claims")).alias("presc_top_pharmacy_pct"),
            mean_per_claim(F.sum("weekend")).alias("presc_weekend_ratio"),
        )
    )
    member_stats = (
        roll_up(links, ["prescriber_id", "member_id"])
        .groupBy("prescriber_id")
        .agg(
            count("*").alias("presc_unique_members"),
            avg("claims").alias("presc_claims_per_member"),
            coalesce(avg("opioid_mme"), lit(0.0)).alias("presc_avg_mme_per_patient"),
        )
    )
    attributes = prescribers.select("prescriber_id", "specialty")
    profiles = materialize(
        totals.join(member_stats, "prescriber_id").join(
            attributes, "prescriber_id", "left"
        )
    )
    return with_peer_zscore(
        profiles, ["specialty"], "presc_avg_cost", "presc_cost_peer_zscore"
    )


def build_pharmacy_profiles(links: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Compute ``PHARMACY_FEATURES`` per pharmacy with claims, except the median, which needs claim-level data."""
    totals = (
        roll_up(links, PAIR_KEYS)
        .groupBy("pharmacy_id")
        .agg(
            *_common_aggregates("pharm"),
            count("*").alias("pharm_unique_prescribers"),
            mean_per_claim(F.max("claims")).alias("pharm_top_prescriber_pct"),
            mean_per_claim(F.sum("reversed")).alias("pharm_reversal_rate"),
            mean_per_claim(F.sum("rejected")).alias("pharm_rejection_rate"),
            mean_per_claim(F.sum("brand")).alias("pharm_brand_ratio"),
        )
    )
    member_stats = (
        roll_up(links, ["pharmacy_id", "member_id"])
        .groupBy("pharmacy_id")
        .agg(
            count("*").alias("pharm_unique_members"),
            avg("claims").alias("pharm_claims_per_member"),
        )
    )
    attributes = pharmacies.select("pharmacy_id", "pharmacy_type", "state")
    profiles = materialize(
        totals.join(member_stats, "pharmacy_id").join(attributes, "pharmacy_id", "left")
    )
    with_cost_zscore = with_peer_zscore(
        profiles, ["pharmacy_type", "state"], "pharm_avg_cost", "pharm_cost_peer_zscore"
    )
    return with_peer_zscore(
        with_cost_zscore,
        ["pharmacy_type"],
        "pharm_total_claims",
        "pharm_volume_peer_zscore",
    )


def _compute_median_costs(
    profiles: DataFrame, claims: DataFrame, key: str, prefix: str
) -> DataFrame:
    median_col = f"{prefix}_median_cost"
    count_col = f"{prefix}_total_claims"
    return exact_quantile_by_size(
        claims, key, "total_cost", 0.5, median_col, profiles, count_col
    )


def prescriber_profile(profiles: DataFrame, claims: DataFrame) -> DataFrame:
    """Return all ``PRESCRIBER_FEATURES`` by adding the exact median cost to ``build_prescriber_profiles`` output."""
    medians = _compute_median_costs(profiles, claims, "prescriber_id", "presc")
    return profiles.join(medians, "prescriber_id", "left").select(
        "prescriber_id", *PRESCRIBER_FEATURES
    )


def pharmacy_profile(profiles: DataFrame, claims: DataFrame) -> DataFrame:
    """Return all ``PHARMACY_FEATURES`` by adding the exact median cost to ``build_pharmacy_profiles`` output."""
    medians = _compute_median_costs(profiles, claims, "pharmacy_id", "pharm")
    return profiles.join(medians, "pharmacy_id", "left").select(
        "pharmacy_id", *PHARMACY_FEATURES
    )
