"""Data for the prescriber pages, computed for all prescribers. Filter on ``prescriber_id`` to select one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.numeric import money_sum, percent
from rxsieve.functions.text import contains_ignore_case
from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.common.ranks import with_global_rank, top_per_group
from rxsieve.operators.investigate.overview import (
    flag_totals,
    mean_score,
    riskiest_first,
)
from rxsieve.operators.models.ensemble import is_flagged
from rxsieve.sources.folders import materialize

CARD_COLUMNS = ["full_name", "npi", "dea_number", "specialty", "state", "practice_type"]

PEER_MEASURES = (
    "presc_controlled_ratio",
    "presc_top_pharmacy_pct",
    "presc_after_hours_ratio",
    "presc_cost_peer_zscore",
    "presc_claims_per_member",
)

_RISK_COLUMNS = ["total_claims", "flagged_claims", "flag_pct", "avg_score"]


def build_prescriber_cards(scored: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Aggregate flag totals, mean score and total cost per prescriber with claims, adding details where available."""
    risk_stats = scored.groupBy("prescriber_id").agg(
        *flag_totals(),
        mean_score().alias("avg_score"),
        money_sum("total_cost").alias("total_cost"),
    )
    return risk_stats.join(
        prescribers.select("prescriber_id", *CARD_COLUMNS), "prescriber_id", "left"
    )


def rank_by_risk(cards: DataFrame) -> DataFrame:
    """Add a global ``risk_rank`` to the output of ``build_prescriber_cards``."""
    ranked = with_global_rank(cards, riskiest_first("prescriber_id"), "risk_rank")
    return ranked.select(
        "prescriber_id", "risk_rank", *_RISK_COLUMNS, "total_cost", *CARD_COLUMNS
    )


def search(cards: DataFrame, terms: Sequence[str], limit: int = 20) -> DataFrame:
    """For each term, return the ``limit`` highest-risk prescriber cards whose ID, name or NPI contains it."""
    hits = [
        when(contains_ignore_case(column, term), term)
        for term in terms
        for column in ("prescriber_id", "full_name", "npi")
    ]
    matches = materialize(
        cards.withColumn(
            "search_text", explode(array_distinct(array_compact(array(hits))))
        )
    )
    match_counts = matches.groupBy("search_text").agg(count("*").alias("match_count"))
    top_matches = top_per_group(
        matches, ["search_text"], riskiest_first("prescriber_id"), limit, "match_rank"
    )
    return top_matches.join(match_counts, "search_text").select(
        "search_text",
        "prescriber_id",
        "match_rank",
        "match_count",
        "full_name",
        "specialty",
        "state",
        *_RISK_COLUMNS,
    )


def build_claim_breakdown(scored: DataFrame, drug_limit: int = 10) -> DataFrame:
    """Return each prescriber's flagged claim counts by anomaly type and their most prescribed drugs."""

    def count_by(claims: DataFrame, breakdown: str, column: str) -> DataFrame:
        items = claims.select(
            "prescriber_id",
            lit(breakdown).alias("breakdown"),
            col(column).alias("item"),
        )
        return (
            items.dropna(subset=["item"])
            .groupBy(items.columns)
            .agg(count("*").alias("claim_count"))
        )

    sort_order = [desc("claim_count"), "item"]
    type_rank = row_number().over(
        Window.partitionBy("prescriber_id").orderBy(sort_order)
    )
    types = count_by(
        scored.filter(is_flagged()), "flagged_type", "anomaly_type"
    ).withColumn("item_rank", type_rank)
    drug_counts = count_by(scored, "top_drug", "drug_name")
    top_drugs = top_per_group(
        drug_counts, ["prescriber_id"], sort_order, drug_limit, "item_rank"
    )
    return types.unionByName(top_drugs)


def get_top_pharmacies(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return each prescriber's top pharmacies by claim count, with percentages of the top-N and prescriber totals."""
    pairs = scored.groupBy("prescriber_id", "pharmacy_id").agg(
        count("*").alias("claim_count"), count_if(is_flagged()).alias("flagged_claims")
    )
    top_pairs = top_per_group(
        pairs,
        ["prescriber_id"],
        [desc("claim_count"), "pharmacy_id"],
        limit,
        "link_rank",
    )
    return top_pairs.join(
        scored.groupBy("prescriber_id").count(), "prescriber_id"
    ).select(
        "prescriber_id",
        "pharmacy_id",
        "link_rank",
        "claim_count",
        "flagged_claims",
        percent(
            "claim_count",
            F.sum("claim_count").over(Window.partitionBy("prescriber_id")),
        ).alias("pct_of_shown"),
        percent("claim_count", "count").alias("pct_of_all"),
    )


def compare_with_peers(
    profiles: DataFrame, measures: Sequence[str] = PEER_MEASURES
) -> DataFrame:
    """Compare each measure from ``build_prescriber_profiles`` with the claim-weighted mean for the same specialty."""
    weight = col("presc_total_claims")
    weighted_means = (
        (F.sum(weight * col(name)) / F.sum(when(col(name).isNotNull(), weight))).alias(
            f"peer_{name}"
        )
        for name in measures
    )
    peer_means = (
        profiles.dropna(subset=["specialty"]).groupBy("specialty").agg(*weighted_means)
    )
    comparisons = {
        name: {"own_value": col(name), "peer_value": col(f"peer_{name}")}
        for name in measures
    }
    return (
        join_lookup(profiles, peer_means, "specialty")
        .select(
            "prescriber_id", "specialty", explode_variants("measure_name", comparisons)
        )
        .select("prescriber_id", "measure_name", "specialty", "own_value", "peer_value")
    )
