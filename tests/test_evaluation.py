"""Tests for evaluation metrics and model ranking on small inputs that can be verified by hand."""

import pytest

from rxsieve.operators.evaluation import metrics
from rxsieve.operators.evaluation.detectors import BOOSTED, Detector
from rxsieve.sources.tables import create_literal_df


def make_scores_df(spark, anomaly_scores, normal_scores):
    rows = [(True, score) for score in anomaly_scores] + [
        (False, score) for score in normal_scores
    ]
    return create_literal_df(spark, rows, "is_anomaly boolean, xgb_probability double")


def test_tied_scores_get_half_credit_and_share_a_threshold(spark):
    report = metrics.model_report(
        make_scores_df(spark, [0.9, 0.5], [0.5, 0.1]), [BOOSTED]
    ).first()
    assert (report.roc_auc, report.pr_auc) == pytest.approx(
        (3.5 / 4, 0.5 * 1 + 0.5 * 2 / 3)
    )
    assert (
        report.accuracy,
        report.precision_score,
        report.recall_score,
        report.f1_score,
    ) == (0.75, 2 / 3, 1.0, 0.8)


def test_undefined_metrics_are_zero_without_anomalies(spark):
    report = metrics.model_report(
        make_scores_df(spark, [], [0.2, 0.1]), [BOOSTED]
    ).first()
    assert {
        report[name]
        for name in ("precision_score", "recall_score", "f1_score", "roc_auc", "pr_auc")
    } == {0.0}
    assert report.accuracy == 1.0


@pytest.mark.parametrize("false_alarms, rate", [(1, 0.0312), (3, 0.0938)])
def test_error_rates_round_half_to_even(spark, false_alarms, rate):
    normal_scores = [0.9] * false_alarms + [0.1] * (32 - false_alarms)
    assert (
        metrics.compute_confusion_matrices(
            make_scores_df(spark, [], normal_scores), [BOOSTED]
        )
        .first()
        .false_positive_rate
        == rate
    )


def test_best_detector_ties_are_broken_by_input_order(spark):
    tied_detectors = [
        Detector(name, BOOSTED.score, BOOSTED.condition)
        for name in ("second in the alphabet", "first")
    ]
    best_rows = (
        metrics.compare_models(make_scores_df(spark, [0.9], [0.1]), tied_detectors)
        .filter("is_best")
        .collect()
    )
    assert [row.model_name for row in best_rows] == ["second in the alphabet"]
