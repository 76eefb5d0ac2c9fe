"""Filtering and listing scored claims."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from rxsieve.functions.numeric import money_sum
from rxsieve.functions.risk import RISK_TIERS
from rxsieve.functions.text import contains_ignore_case
from rxsieve.operators.common.ranks import get_top_rows
from rxsieve.operators.explain import text
from rxsieve.operators.explain.reports import get_top_contributions
from rxsieve.operators.investigate.overview import mean_score
from rxsieve.operators.models.ensemble import is_flagged
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import create_literal_df

ALL_OPTION = "All"
MIN_SCORE = 0.3

LIST_COLUMNS = [
    "claim_id",
    "service_date",
    "member_id",
    "prescriber_id",
    "pharmacy_id",
    "drug_name",
    "quantity",
    "total_cost",
    "ensemble_score",
    "risk_tier",
    "anomaly_type",
]

DETAIL_COLUMNS = [
    "service_date",
    "drug_name",
    "therapeutic_class",
    "quantity",
    "days_supply",
    "total_cost",
    "ensemble_score",
    "xgb_probability",
    "if_anomaly_score",
    "rule_flags_count",
    "risk_tier",
    "is_anomaly",
    "anomaly_type",
]


@dataclass(frozen=True)
class ClaimFilter:
    """Optional filters that an investigator can apply to scored claims.

    Anomaly type, risk tier and claim IDs match exactly; pharmacy and prescriber IDs by case-insensitive substring.
    """

    min_score: float | None = MIN_SCORE
    anomaly_type: str | None = None
    risk_tier: str | None = None
    pharmacy_text: str | None = None
    prescriber_text: str | None = None
    claim_ids: Sequence[str] | None = None

    def apply(self, scored: DataFrame) -> DataFrame:
        """Return the claims that match all active filters."""
        if self.min_score is not None:
            scored = scored.filter(col("ensemble_score") >= self.min_score)
        for column, value in (
            ("anomaly_type", self.anomaly_type),
            ("risk_tier", self.risk_tier),
        ):
            if value is not None:
                scored = scored.filter(col(column) == value)
        for column, substring in (
            ("pharmacy_id", self.pharmacy_text),
            ("prescriber_id", self.prescriber_text),
        ):
            if substring:
                scored = scored.filter(contains_ignore_case(column, substring))
        if self.claim_ids is not None:
            scored = scored.filter(col("claim_id").isin(list(self.claim_ids)))
        return scored


def _score_descending_order() -> list[Column | str]:
    return [-col("ensemble_score"), "claim_id"]


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("claim_count"),
        count_if("is_anomaly").alias("anomaly_count"),
        mean_score().alias("avg_score"),
        money_sum("total_cost").alias("total_cost"),
    ]


def get_filter_options(scored: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` to use as filter options."""
    return scored.select(column).dropna().distinct()


def compute_filter_stats(scored: DataFrame, filters: ClaimFilter) -> DataFrame:
    """Aggregate the matching claims into one row: claim count, labelled anomaly count, mean score and total cost."""
    return filters.apply(scored).agg(*_summary_aggregates())


def compute_filter_stats_grid(
    scored: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``compute_filter_stats`` metrics per anomaly type and tier, including 'All' and empty combinations."""

    def explode_options(column: str) -> Column:
        return explode(
            when(col(column) != ALL_OPTION, array(lit(ALL_OPTION), column)).otherwise(
                lit([ALL_OPTION])
            )
        )

    stats = (
        ClaimFilter(min_score)
        .apply(scored)
        .withColumn("type_filter", explode_options("anomaly_type"))
        .withColumn("tier_filter", explode_options("risk_tier"))
        .groupBy("type_filter", "tier_filter")
        .agg(*_summary_aggregates())
    )
    type_options = create_literal_df(
        scored.sparkSession, [(ALL_OPTION,)], "type_filter string"
    ).union(
        get_filter_options(scored, "anomaly_type").filter(
            col("anomaly_type") != ALL_OPTION
        )
    )
    grid = type_options.withColumn(
        "tier_filter", explode(lit([ALL_OPTION, *RISK_TIERS]))
    )
    return grid.join(stats, grid.columns, "left").fillna(
        0, ["claim_count", "anomaly_count", "total_cost"]
    )


def get_matching_claims(scored: DataFrame, filters: ClaimFilter) -> DataFrame:
    """Return all matching claims, sorted by descending score."""
    return filters.apply(scored).select(LIST_COLUMNS).orderBy(_score_descending_order())


def get_top_claims(
    scored: DataFrame, filters: ClaimFilter, limit: int = 500
) -> DataFrame:
    """Return the top ``limit`` matching claims by score, with their ``list_rank``."""
    return get_top_rows(
        filters.apply(scored).select(LIST_COLUMNS),
        _score_descending_order(),
        limit,
        "list_rank",
    )


def get_claim_details(scored: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return each claim's detail columns, with an ``explanation`` if ``text.collect_top_reasons`` found reasons."""
    with_reasons = scored.select("claim_id", *DETAIL_COLUMNS).join(
        reasons, "claim_id", "left"
    )
    return with_reasons.select(
        "claim_id", *DETAIL_COLUMNS, text.explanation().alias("explanation")
    )


def build_flagged_queue(
    scored: DataFrame, contributions: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the top ``limit`` flagged claims by score, each with its top feature contribution if available."""
    flagged = scored.filter(is_flagged()).select("claim_id", *DETAIL_COLUMNS)
    queue = materialize(
        get_top_rows(flagged, _score_descending_order(), limit, "queue_rank")
    )
    top_contributions = get_top_contributions(
        contributions.join(queue, "claim_id", "semi"), 1
    )
    return queue.join(top_contributions, "claim_id", "left").select(
        "claim_id",
        "queue_rank",
        *DETAIL_COLUMNS,
        col("feature").alias("top_feature"),
        col("contribution").alias("top_contribution"),
    )
