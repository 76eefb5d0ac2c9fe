"""Combine the isolation forest, classifier and rule scores into a weighted risk score."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from rxsieve.functions.numeric import indicator, round_half_even
from rxsieve.functions.risk import SCORE_DECIMALS, risk_tier

WEIGHT_TOLERANCE = 0.01


@dataclass(frozen=True)
class EnsembleSettings:
    """Weights for the three detectors, which must sum to 1, and the minimum score for flagging a claim."""

    forest_weight: float = 0.25
    boosted_weight: float = 0.55
    rules_weight: float = 0.20
    threshold: float = 0.5

    def __post_init__(self) -> None:
        total = self.forest_weight + self.boosted_weight + self.rules_weight
        if not round(abs(total - 1), SCORE_DECIMALS) < WEIGHT_TOLERANCE:
            raise ValueError(f"the ensemble weights add up to {total:g}, not 1")


def with_rule_score(scores: DataFrame, max_flags: int | None = None) -> DataFrame:
    """Add ``rule_score``: the flag count divided by ``max_flags``, which defaults to the maximum in ``scores``."""
    max_count = (
        scores.agg(F.max("rule_flags_count")).scalar()
        if max_flags is None
        else lit(max_flags)
    )
    return scores.withColumn(
        "rule_score", col("rule_flags_count") / greatest(max_count, lit(1))
    )


def blend(
    forest_weight: Column | float,
    boosted_weight: Column | float,
    rules_weight: Column | float,
) -> Column:
    """Return the weighted sum of the three detector scores. Apply ``with_rule_score`` first."""
    weighted_sum = (
        col("if_anomaly_score") * forest_weight
        + col("xgb_probability") * boosted_weight
        + col("rule_score") * rules_weight
    )
    return round_half_even(weighted_sum, SCORE_DECIMALS)


def with_ensemble(
    scores: DataFrame,
    settings: EnsembleSettings = EnsembleSettings(),
    max_flags: int | None = None,
) -> DataFrame:
    """Add ``rule_score``, ``ensemble_score``, ``ensemble_prediction`` and ``risk_tier``. Scores are not clipped."""
    score = blend(
        settings.forest_weight, settings.boosted_weight, settings.rules_weight
    )
    prediction_columns = {
        "ensemble_prediction": indicator(col("ensemble_score") >= settings.threshold),
        "risk_tier": risk_tier("ensemble_score"),
    }
    return (
        with_rule_score(scores, max_flags)
        .withColumn("ensemble_score", score)
        .withColumns(prediction_columns)
    )


def is_flagged() -> Column:
    """Return a predicate for claims flagged by the ensemble. Apply ``with_ensemble`` first."""
    return col("ensemble_prediction") == 1
