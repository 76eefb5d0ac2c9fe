"""Network features: prescriber-pharmacy exclusivity, and doctor and pharmacy shopping by members.

``links`` holds claim totals at the grain that each function requires, or finer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, log1p, when

from rxsieve.functions.numeric import indicator
from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.features.totals import (
    LINK_KEYS,
    MEMBER_CLASS_KEYS,
    PAIR_KEYS,
    mean_per_claim,
    aggregate_totals,
)
from rxsieve.sources.folders import materialize

NETWORK_FEATURES = (
    "pair_claim_count",
    "pair_presc_exclusivity",
    "pair_pharm_exclusivity",
    "pair_log_volume",
    "member_class_unique_prescribers",
    "member_unique_pharmacies",
    "member_unique_prescribers",
    "member_total_claims",
    "member_controlled_ratio",
    "doctor_shopping_signal",
    "pharmacy_shopping_signal",
)

# Minimum distinct prescribers in one class, or distinct pharmacies overall, that flag a member for shopping.
SHOPPING_PROVIDER_THRESHOLD = 3


def build_network_links(claims: DataFrame) -> DataFrame:
    """Build and materialize ``links`` with only the totals that the network features use."""
    return materialize(
        aggregate_totals(claims, LINK_KEYS).select(*LINK_KEYS, "claims", "controlled")
    )


def with_exclusivity(
    pairs: DataFrame, prescriber_totals: DataFrame, pharmacy_totals: DataFrame
) -> DataFrame:
    """Join prescriber and pharmacy totals to each pair, and add its share of each total and its log volume."""
    claim_count = col("pair_claim_count")
    return join_lookup(
        join_lookup(pairs, prescriber_totals, "prescriber_id"),
        pharmacy_totals,
        "pharmacy_id",
    ).withColumns(
        {
            "pair_presc_exclusivity": claim_count / col("presc_total_claims"),
            "pair_pharm_exclusivity": claim_count / col("pharm_total_claims"),
            "pair_log_volume": log1p(claim_count),
        }
    )


def count_claims_by_pair(links: DataFrame) -> DataFrame:
    """Compute ``pair_claim_count`` for each prescriber-pharmacy pair with at least one claim."""
    return links.groupBy(PAIR_KEYS).agg(F.sum("claims").alias("pair_claim_count"))


def compute_pair_exclusivity(links: DataFrame) -> DataFrame:
    """Return one row per prescriber-pharmacy pair with its claim count, provider totals and exclusivity ratios."""
    pairs = count_claims_by_pair(links)
    return with_exclusivity(
        pairs,
        pairs.groupBy("prescriber_id").agg(
            F.sum("pair_claim_count").alias("presc_total_claims")
        ),
        pairs.groupBy("pharmacy_id").agg(
            F.sum("pair_claim_count").alias("pharm_total_claims")
        ),
    )


def compute_member_totals(links: DataFrame) -> DataFrame:
    """Compute each member's claim count, controlled-substance ratio and distinct pharmacy and prescriber counts."""
    return links.groupBy("member_id").agg(
        count_distinct("pharmacy_id").alias("member_unique_pharmacies"),
        count_distinct("prescriber_id").alias("member_unique_prescribers"),
        F.sum("claims").alias("member_total_claims"),
        mean_per_claim(F.sum("controlled")).alias("member_controlled_ratio"),
    )


def compute_member_class_totals(links: DataFrame) -> DataFrame:
    """Count distinct prescribers per member and therapeutic class. The count is null when the class is null."""
    prescriber_count = when(
        col("therapeutic_class").isNotNull(), count_distinct("prescriber_id")
    )
    return links.groupBy(MEMBER_CLASS_KEYS).agg(
        prescriber_count.alias("member_class_unique_prescribers")
    )


def with_shopping_signals(member_classes: DataFrame, members: DataFrame) -> DataFrame:
    """Join the member's totals to each member-class row, and add both shopping signals."""
    return join_lookup(member_classes, members, "member_id").withColumns(
        {
            "doctor_shopping_signal": indicator(
                col("member_class_unique_prescribers") >= SHOPPING_PROVIDER_THRESHOLD
            ),
            "pharmacy_shopping_signal": indicator(
                col("member_unique_pharmacies") >= SHOPPING_PROVIDER_THRESHOLD
            ),
        }
    )


def with_network_features(claims: DataFrame, links: DataFrame) -> DataFrame:
    """Add all ``NETWORK_FEATURES``. The aggregates are pre-joined, so the claims are joined only twice."""
    shopping_signals = with_shopping_signals(
        compute_member_class_totals(links), compute_member_totals(links)
    )
    link_count = links.count()
    joined = join_lookup(
        claims, compute_pair_exclusivity(links), PAIR_KEYS, at_most=link_count
    )
    joined = join_lookup(
        joined, shopping_signals, MEMBER_CLASS_KEYS, at_most=link_count
    )
    return joined.select(*claims.columns, *NETWORK_FEATURES)
