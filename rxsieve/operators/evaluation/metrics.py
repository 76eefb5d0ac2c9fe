"""Confusion matrices and derived classification metrics. A metric with a zero denominator is 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, bround, col, count, count_if, lit

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.numeric import safe_divide
from rxsieve.operators.common.ranks import get_top_rows
from rxsieve.operators.evaluation.curves import curve_areas
from rxsieve.operators.evaluation.detectors import ALL_DETECTORS, MODELS, Detector
from rxsieve.sources.schemas import LABEL

CONFUSION_CELLS = {
    "tn": "true_negatives",
    "fp": "false_positives",
    "fn": "false_negatives",
    "tp": "true_positives",
}
RATE_DECIMALS = 4


def _cell_rate(cell: str, *other_cells: str) -> Column:
    return safe_divide(cell, sum(col(name) for name in (cell, *other_cells)))


def precision_score() -> Column:
    """Return the fraction of flagged claims that are anomalous."""
    return _cell_rate("true_positives", "false_positives")


def recall_score() -> Column:
    """Return the fraction of anomalous claims that are flagged."""
    return _cell_rate("true_positives", "false_negatives")


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall."""
    numerator = 2 * col("true_positives")
    return safe_divide(
        numerator, numerator + col("false_positives") + col("false_negatives")
    )


def _total_claim_count() -> Column:
    return sum(col(cell) for cell in CONFUSION_CELLS.values())


def _error_rates() -> dict[str, Column]:
    return {
        "false_positive_rate": bround(
            _cell_rate("false_positives", "true_negatives"), RATE_DECIMALS
        ),
        "false_negative_rate": bround(
            _cell_rate("false_negatives", "true_positives"), RATE_DECIMALS
        ),
    }


def compute_confusion_counts(
    scored: DataFrame, detectors: Sequence[Detector] = MODELS
) -> DataFrame:
    """Compute each detector's four confusion matrix counts in a single pass over the claims."""
    is_anomalous = col(LABEL)

    def build_cell_counts(is_flagged: Column) -> dict[str, Column]:
        conditions = (
            ~is_anomalous & ~is_flagged,
            ~is_anomalous & is_flagged,
            is_anomalous & ~is_flagged,
            is_anomalous & is_flagged,
        )
        return {
            cell: count_if(condition)
            for cell, condition in zip(
                CONFUSION_CELLS.values(), conditions, strict=True
            )
        }

    return scored.agg(
        explode_variants(
            "model_name",
            {
                detector.name: build_cell_counts(detector.flags())
                for detector in detectors
            },
        )
    )


def compute_confusion_matrices(
    scored: DataFrame, detectors: Sequence[Detector] = MODELS
) -> DataFrame:
    """Compute confusion counts, their shares of all claims, and the false positive and false negative rates."""
    shares = {
        f"{prefix}_share": safe_divide(cell, _total_claim_count())
        for prefix, cell in CONFUSION_CELLS.items()
    }
    return compute_confusion_counts(scored, detectors).withColumns(
        {**shares, **_error_rates()}
    )


def build_threshold_report(
    scored: DataFrame, detectors: Sequence[Detector] = ALL_DETECTORS
) -> DataFrame:
    """Compute each detector's confusion counts, error rates, accuracy, precision, recall and F1 in a single pass."""
    metrics = {
        **_error_rates(),
        "accuracy": safe_divide(
            col("true_positives") + col("true_negatives"), _total_claim_count()
        ),
        "precision_score": precision_score(),
        "recall_score": recall_score(),
        "f1_score": f1_score(),
    }
    return compute_confusion_counts(scored, detectors).withColumns(metrics)


def model_report(
    scored: DataFrame, detectors: Sequence[Detector] = ALL_DETECTORS
) -> DataFrame:
    """Extend ``build_threshold_report`` with ROC AUC and PR AUC, which require sorting the scores."""
    auc_metrics = curve_areas(scored, detectors).select(
        "model_name", "roc_auc", "pr_auc"
    )
    return build_threshold_report(scored, detectors).join(auc_metrics, "model_name")


def compare_models(
    scored: DataFrame, detectors: Sequence[Detector] = ALL_DETECTORS
) -> DataFrame:
    """Return each detector's main metrics, marking the highest F1 as ``is_best``; ties go to the first listed."""
    report = model_report(scored, detectors).select(
        "model_name",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "roc_auc",
        "pr_auc",
    )
    detector_order = array_position(
        lit([detector.name for detector in detectors]), col("model_name")
    )
    ranked = get_top_rows(
        report, [-col("f1_score"), detector_order], len(detectors), "rank"
    )
    return ranked.withColumn("is_best", col("rank") == 1).drop("rank")


def detection_rate_by_type(
    scored: DataFrame, detectors: Sequence[Detector] = MODELS
) -> DataFrame:
    """Compute the fraction of claims flagged, per detector and anomaly type."""
    detected_counts = {
        detector.name: {"detected": count_if(detector.flags())}
        for detector in detectors
    }
    counts = (
        scored.filter(col("anomaly_type") != "none")
        .groupBy("anomaly_type")
        .agg(count("*").alias("total"), explode_variants("model_name", detected_counts))
    )
    rate = bround(safe_divide("detected", "total"), RATE_DECIMALS)
    return counts.select(
        "model_name", "anomaly_type", "total", "detected", rate.alias("detection_rate")
    )
