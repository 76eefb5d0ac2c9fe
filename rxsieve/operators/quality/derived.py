"""Data quality checks for job outputs: the feature table and scored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.risk import RISK_TIERS
from rxsieve.operators.common.joins import union_all
from rxsieve.operators.evaluation.metrics import model_report
from rxsieve.operators.quality.report import (
    count_violations,
    compute_check_metrics,
    combine_check_results,
)
from rxsieve.sources.folders import materialize

BINARY_FEATURES = (
    "is_controlled",
    "is_specialty",
    "is_weekend",
    "is_after_hours",
    "high_refill",
)
NON_NEGATIVE_FEATURES = (
    "cost_vs_awp_ratio",
    "quantity_vs_typical",
    "dispensing_fee_ratio",
    "plan_paid_ratio",
    "presc_controlled_ratio",
    "pharm_controlled_ratio",
    "rule_flags_count",
    "opioid_mme_daily",
    "doctor_shopping_signal",
    "pharmacy_shopping_signal",
)
UNIT_RANGE_FEATURES = (
    "cost_percentile",
    "pair_presc_exclusivity",
    "pair_pharm_exclusivity",
)
CRITICAL_FEATURES = (
    "cost_vs_awp_ratio",
    "quantity_vs_typical",
    "is_controlled",
    "is_weekend",
    "is_after_hours",
    "cost_percentile",
    "dispensing_fee_ratio",
    "rule_flags_count",
    "is_anomaly",
)

# How far scaled scores may fall outside [0, 1].
SCORE_TOLERANCE = 0.01

# Release gate quality checks: check name -> (detector, metric, minimum passing value).
MIN_QUALITY_THRESHOLDS = {
    "boosted_f1": ("boosted", "f1_score", 0.60),
    "boosted_recall": ("boosted", "recall_score", 0.70),
    "ensemble_f1": ("ensemble", "f1_score", 0.65),
    "ensemble_roc_auc": ("ensemble", "roc_auc", 0.85),
}


def _count_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a single-row ``violations`` count of rows lacking a one-to-one match. Both inputs need the same columns."""
    signed_rows = left.withColumn("side", lit(1)).unionByName(
        right.withColumn("side", lit(-1))
    )
    count_diffs = signed_rows.groupBy(left.columns).agg(
        F.abs(F.sum("side")).alias("surplus")
    )
    return count_diffs.agg(F.sum("surplus").alias("violations")).fillna(0)


def check_features(features: DataFrame, claims: DataFrame) -> DataFrame:
    """Count invalid values, nulls in critical features, and missing, extra or relabelled claims, per check and column."""
    checks = [
        *(("binary", name, ~col(name).isin(0, 1)) for name in BINARY_FEATURES),
        *(("non_negative", name, col(name) < 0) for name in NON_NEGATIVE_FEATURES),
        *(
            ("unit_range", name, isnull(name) | ~col(name).between(0, 1))
            for name in UNIT_RANGE_FEATURES
        ),
        *(
            ("not_null", name, isnull(name) | isnan(col(name).cast("double")))
            for name in CRITICAL_FEATURES
        ),
    ]
    checked_df = materialize(
        features.select("claim_id", *dict.fromkeys(name for _, name, _ in checks))
    )

    def build_result(check_name: str, column_name: str, violations: Column) -> Column:
        labels = lit(check_name).alias("check_name"), lit(column_name).alias(
            "column_name"
        )
        return struct(*labels, violations.alias("violations"))

    match_columns = ["claim_id", "is_anomaly"]
    unmatched_df = _count_unmatched_rows(
        claims.select(match_columns), checked_df.select(match_columns)
    )
    return combine_check_results(
        checked_df.agg(
            inline(
                array(
                    [
                        build_result(check, name, count_if(invalid))
                        for check, name, invalid in checks
                    ]
                )
            )
        ),
        unmatched_df.select(
            inline(array(build_result("preserved", "is_anomaly", col("violations"))))
        ),
    )


def check_scores(scored: DataFrame) -> DataFrame:
    """Count invalid values in each score, prediction and tier column present in ``scored``."""
    constraints = {
        "forest_range": (
            "if_anomaly_score",
            lambda score: score.between(-SCORE_TOLERANCE, 1 + SCORE_TOLERANCE),
        ),
        "forest_binary": ("if_prediction", lambda prediction: prediction.isin(0, 1)),
        "boosted_range": ("xgb_probability", lambda score: score.between(0, 1)),
        "boosted_binary": ("xgb_prediction", lambda prediction: prediction.isin(0, 1)),
        "ensemble_range": (
            "ensemble_score",
            lambda score: score.between(-SCORE_TOLERANCE, 1 + SCORE_TOLERANCE),
        ),
        "ensemble_binary": (
            "ensemble_prediction",
            lambda prediction: prediction.isin(0, 1),
        ),
        "known_tier": (
            "risk_tier",
            lambda tier: tier.isNull() | tier.isin(*RISK_TIERS),
        ),
    }
    columns = set(scored.columns)
    counts = {
        name: count_violations(is_valid(col(column)))
        for name, (column, is_valid) in constraints.items()
        if column in columns
    }
    return combine_check_results(compute_check_metrics(scored, "violations", counts))


def check_release_readiness(scored: DataFrame) -> DataFrame:
    """Check that scores are in range, models meet quality thresholds, and the ensemble beats the forest and rules on F1."""
    stored_scores = scored.select(
        "if_anomaly_score", "if_prediction", "xgb_probability", "ensemble_score"
    )
    range_checks = check_scores(stored_scores).withColumnRenamed(
        "violations", "observed"
    )

    def get_metric(detector: str, metric: str) -> Column:
        return F.max(when(col("model_name") == detector, col(metric)))

    quality_checks = {
        name: {
            "observed": get_metric(detector, metric),
            "passed": get_metric(detector, metric) >= threshold,
        }
        for name, (detector, metric, threshold) in MIN_QUALITY_THRESHOLDS.items()
    }
    for baseline in ("forest", "rules"):
        f1_gain = get_metric("ensemble", "f1_score") - get_metric(baseline, "f1_score")
        quality_checks[f"beats_{baseline}"] = {
            "observed": f1_gain,
            "passed": f1_gain > 0,
        }
    return union_all(
        range_checks,
        model_report(scored).agg(explode_variants("check_name", quality_checks)),
    )
