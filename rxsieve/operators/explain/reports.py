"""Reports on a contributions table with one row per claim and feature. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.numeric import logistic
from rxsieve.functions.risk import SCORE_DECIMALS
from rxsieve.operators.common.ranks import with_global_rank, get_top_rows
from rxsieve.operators.explain.shapley import get_explained_features

# Display labels for the sign of a contribution.
INCREASES_RISK_LABEL = "↑ increases risk"
DECREASES_RISK_LABEL = "↓ decreases risk"


def collect_top_contributions(top_n: int) -> Column:
    """Aggregate a claim's rows into its ``top_n`` contributions by magnitude, buffering one row per feature."""
    entry = struct(
        (-F.abs("contribution")).alias("order"),
        "feature",
        "raw_value",
        "contribution",
        "base_value",
    )
    return F.slice(sort_array(collect_set(entry)), 1, top_n)


def get_top_contributions(contributions: DataFrame, top_n: int) -> DataFrame:
    """Return each claim's ``top_n`` contributions by magnitude, with a 1-based ``contribution_rank``."""
    exploded = contributions.groupBy("claim_id").agg(
        posexplode(collect_top_contributions(top_n))
    )
    return exploded.select(
        "claim_id", "col.*", (col("pos") + 1).alias("contribution_rank")
    ).drop("order")


def compute_global_importance(contributions: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank features by mean absolute contribution."""
    means = (
        contributions.select("claim_id", "feature", "contribution")
        .distinct()
        .groupBy("feature")
        .agg(
            count("*").alias("claim_count"),
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
        )
    )
    ranked = with_global_rank(
        means,
        [-F.round("mean_abs_contribution", SCORE_DECIMALS), "feature"],
        "importance_rank",
    )
    rank = col("importance_rank")
    return ranked.withColumns(
        {"importance_rank": rank.cast("int"), "in_top_list": rank <= top_n}
    )


def build_waterfalls(contributions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each claim's top contributions with their direction and the cumulative log-odds."""
    cumulative_window = Window.partitionBy("claim_id").orderBy("contribution_rank")
    return get_top_contributions(contributions, top_n).select(
        "claim_id",
        "contribution_rank",
        "feature",
        "raw_value",
        "contribution",
        when(col("contribution") > 0, INCREASES_RISK_LABEL)
        .otherwise(DECREASES_RISK_LABEL)
        .alias("direction"),
        (col("base_value") + F.sum("contribution").over(cumulative_window)).alias(
            "running_total"
        ),
    )


def build_dependence_data(
    contributions: DataFrame, feature: str, interaction_feature: str | None = None
) -> DataFrame:
    """Return a feature's value and contribution per claim, plus an interaction feature's value to colour the plot."""
    is_main = col("feature") == feature
    is_interaction = col("feature") == lit(interaction_feature)
    return (
        contributions.filter(is_main | is_interaction)
        .groupBy("claim_id")
        .agg(
            F.max(when(is_main, col("raw_value"))).alias("feature_value"),
            F.max(when(is_main, col("contribution"))).alias("contribution"),
            F.max(when(is_interaction, col("raw_value"))).alias("interaction_value"),
        )
        .filter(col("contribution").isNotNull())
    )


def compute_sample_importance(explained: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution, directly from the output of ``explain``."""
    features = get_explained_features(explained)
    aggregations = {
        name: {
            "sample_size": count("*"),
            "mean_abs_contribution": avg(F.abs(col("contributions")[name])),
        }
        for name in features
    }
    importances = explained.agg(explode_variants("feature", aggregations)).fillna(0)
    return get_top_rows(
        importances,
        [-col("mean_abs_contribution"), "feature"],
        len(features),
        "importance_rank",
    )


def summarise_top_contributions(explained: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each claim's top contributions and the sum of the rest from ``explain`` output, without a shuffle."""
    reasons = [
        struct(
            (-F.abs(col("contributions")[name])).alias("largest_first"),
            lit(name).alias("feature"),
            col("raw_values")[name].alias("raw_value"),
            col("contributions")[name].alias("contribution"),
        )
        for name in get_explained_features(explained)
    ]
    other_contributions = F.slice("reasons.contribution", top_n + 1, len(reasons))
    return (
        explained.withColumn("reasons", sort_array(array(reasons)))
        .withColumn(
            "other_contributions",
            aggregate(other_contributions, lit(0.0), lambda acc, x: acc + x),
        )
        .select("*", posexplode(F.slice("reasons", 1, top_n)).alias("index", "reason"))
        .select(
            "claim_id",
            (col("index") + 1).alias("reason_rank"),
            "reason.feature",
            "reason.raw_value",
            "reason.contribution",
            "other_contributions",
            "base_value",
            logistic("margin").alias("xgb_probability"),
        )
    )
