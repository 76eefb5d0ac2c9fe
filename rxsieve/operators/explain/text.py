"""Natural-language explanations formatted as Markdown."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    transform,
    translate,
    when,
)

from rxsieve.functions.text import format_decimal
from rxsieve.operators.explain.reports import collect_top_contributions

DEFAULT_REASON_COUNT = 5

# Contributions above these magnitudes are described as strong or moderate, and the rest as slight.
STRONG_CONTRIBUTION_THRESHOLD = 1.0
MODERATE_CONTRIBUTION_THRESHOLD = 0.3

# Ratios up to this value are formatted as percentages, and larger ones as multiples.
MAX_PERCENTAGE_RATIO = 1.5


def _format_value(feature: Column, value: Column) -> Column:
    """Format a raw value using the unit inferred from the feature name."""
    formatted_ratio = when(
        value <= MAX_PERCENTAGE_RATIO, format_decimal(value * 100, "0.0'%'")
    ).otherwise(format_decimal(value, "0.00x"))
    return (
        when(feature.rlike("ratio|pct|percentile"), formatted_ratio)
        .when(feature.contains("zscore"), format_decimal(value, "+0.0σ;-0.0σ"))
        .when(feature.contains("mme"), format_decimal(value, "0' MME'"))
        .when(
            feature.rlike("^(is_|high_refill)"), when(value != 0, "Yes").otherwise("No")
        )
        .when(feature.rlike("count|signal"), format_decimal(value, "0"))
        .otherwise(format_decimal(value, "0.00"))
    )


def _format_reason(reason: Column, labels: Mapping[str, str]) -> Column:
    feature = reason["feature"]
    contribution = reason["contribution"]
    value = _format_value(feature, reason["raw_value"])
    custom_labels = (when(feature == name, text) for name, text in labels.items())
    label = coalesce(*custom_labels, translate(feature, "_", " "))
    magnitude = F.abs(contribution)
    strength = (
        when(magnitude > STRONG_CONTRIBUTION_THRESHOLD, "strongly")
        .when(magnitude > MODERATE_CONTRIBUTION_THRESHOLD, "moderately")
        .otherwise("slightly")
    )
    direction = when(contribution > 0, "increases").otherwise("decreases")
    return format_string(
        "  • The **%s** (%s) %s %s the risk score", label, value, strength, direction
    )


def collect_top_reasons(
    contributions: DataFrame, top_n: int = DEFAULT_REASON_COUNT
) -> DataFrame:
    """Collect each claim's ``top_n`` contributions as ``reasons``, along with its ``base_value``, in one shuffle."""
    return contributions.groupBy("claim_id").agg(
        collect_top_contributions(top_n).alias("reasons"),
        F.min("base_value").alias("base_value"),
    )


def explanation(labels: Mapping[str, str] | None = None) -> Column:
    """Format a claim's drug, cost, ``collect_top_reasons`` output and base score; null if it has no reasons.

    ``labels`` maps features to display labels. Other features use their name, with underscores replaced by spaces.
    """
    text = format_string(
        "**Claim %s** — %s ($%s)\n\nThis claim was flagged because:\n%s\n\n_Base risk score: %s_",
        "claim_id",
        coalesce("drug_name", lit("Unknown")),
        format_decimal(coalesce("total_cost", lit(0.0)), "#,##0.00"),
        array_join(
            transform("reasons", lambda reason: _format_reason(reason, labels or {})),
            "\n",
        ),
        format_decimal(col("base_value"), "0.000"),
    )
    return when(col("reasons").isNotNull(), text)


def explanation_text(
    contributions: DataFrame,
    claims: DataFrame,
    top_n: int = DEFAULT_REASON_COUNT,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one ``explanation`` per explained claim, including those missing from ``claims``."""
    details = claims.select("claim_id", "drug_name", "total_cost")
    explained = collect_top_reasons(contributions, top_n).join(
        details, "claim_id", "left"
    )
    return explained.select("claim_id", explanation(labels).alias("explanation"))
