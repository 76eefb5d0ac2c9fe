"""Model evaluation jobs.

``scores_dir`` is the output directory of a training or scoring run. If omitted, the archived claims are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.evaluation import curves, metrics, tuning
from rxsieve.plans.inputs import read_scored


def model_comparison(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Compare the forest, classifier, rules and ensemble, and identify the model with the best F1."""
    return metrics.compare_models(read_scored(spark, data_dir, scores_dir))


def model_report(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Report each detector's confusion counts, error rates, classification metrics, ROC AUC and PR AUC."""
    return metrics.model_report(read_scored(spark, data_dir, scores_dir))


def confusion_matrices(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix, with proportions and error rates."""
    return metrics.compute_confusion_matrices(read_scored(spark, data_dir, scores_dir))


def detection_rate_by_type(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Compute each model's detection rate by anomaly type."""
    return metrics.detection_rate_by_type(read_scored(spark, data_dir, scores_dir))


def roc_and_pr_curves(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return curves.curve_points(read_scored(spark, data_dir, scores_dir))


def approx_curve_areas(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Approximate each model's ROC and PR AUC from binned scores, for tables with too many distinct scores to sort."""
    return curves.approximate_curve_areas(read_scored(spark, data_dir, scores_dir))


def ensemble_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    weights: Sequence[Sequence[int]] = tuning.WEIGHT_GRID,
    thresholds: Sequence[int] = tuning.THRESHOLDS,
) -> DataFrame:
    """Compute the ensemble's flagged claim count and F1 over a grid of ``weights`` and ``thresholds``.

    Weights and thresholds are integer percentages.
    """
    return tuning.sweep_weights(
        read_scored(spark, data_dir, scores_dir), weights, thresholds
    )
