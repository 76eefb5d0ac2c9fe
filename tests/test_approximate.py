"""Tests that sketch-based queries match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from rxsieve.plans import evaluation
from tests.comparing import run_reference_sql


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_is_within_tolerance(spark, data_dir):
    exact_by_model = {
        row["model_name"]: row
        for row in run_reference_sql("model_report", data_dir).to_pylist()
    }
    estimates = evaluation.approx_curve_areas(spark, data_dir).collect()
    assert sorted(row.model_name for row in estimates) == [
        "boosted",
        "ensemble",
        "forest",
    ]
    for row in estimates:
        expected = exact_by_model[row.model_name]
        assert (
            row.anomaly_count
            == expected["true_positives"] + expected["false_negatives"]
        )
        assert (
            row.normal_count == expected["true_negatives"] + expected["false_positives"]
        )
        assert row.approx_roc_auc == pytest.approx(expected["roc_auc"], abs=0.001)
        assert row.approx_pr_auc == pytest.approx(expected["pr_auc"], abs=0.015)
