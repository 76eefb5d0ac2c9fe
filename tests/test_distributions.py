"""Tests for feature distributions and drift."""

import math
from datetime import date

import numpy as np
import pytest
from rxsieve.operators.quality import distributions
from rxsieve.sources.tables import create_literal_df


def test_psi_is_zero_for_same_distribution_and_smooths_empty_bins(spark):
    baseline = [(date(2025, 6, 30), float(value)) for value in range(1, 11)]
    july = [(date(2025, 7, 1), value + 1e-10) for value in range(1, 11)] * 2
    august = [(date(2025, 8, 31), 99.0)]
    df = create_literal_df(
        spark, baseline + july + august, "service_date date, cost double"
    )
    last_bin_only_psi = 9 * (0.0001 - 0.1) * math.log(0.001) + 0.9 * math.log(10)
    assert sorted(
        distributions.compute_monthly_drift(
            df, ["cost"], date(2025, 7, 1), 0.2
        ).collect()
    ) == [
        ("cost", "2025-07", 10, 20, 0.0, False),
        ("cost", "2025-08", 10, 1, pytest.approx(last_bin_only_psi), True),
    ]
    assert (
        distributions.compute_monthly_drift(
            df, ["cost"], date(2025, 1, 1), 0.2
        ).collect()
        == []
    )


def test_drift_unpivots_only_baseline_rows(spark, monkeypatch):
    features = [f"v{n}" for n in range(10)]
    unpivoted_dfs = []
    unpivot = distributions._one_row_per_value
    date_expr = "if(id < 100, date'2025-01-01', date'2025-07-01') AS service_date"
    feature_exprs = (
        f"double(id % 100 + if(id < 100, 0, {n} * 100)) AS v{n}" for n in range(10)
    )
    df = spark.range(300).selectExpr(date_expr, *feature_exprs)
    monkeypatch.setattr(
        distributions,
        "_one_row_per_value",
        lambda *args: unpivoted_dfs.append(unpivot(*args)) or unpivoted_dfs[-1],
    )
    psi_by_feature = {
        row.feature: row.psi
        for row in distributions.compute_monthly_drift(
            df, features, date(2025, 7, 1), 0.2
        ).collect()
    }
    shifted_psi = 9 * (1e-4 - 0.1) * math.log(1e-4 / 0.1) + 0.9 * math.log(10)
    assert psi_by_feature == pytest.approx(
        {"v0": 0, **dict.fromkeys(features[1:], shifted_psi)}
    )
    assert sum(unpivoted_df.count() for unpivoted_df in unpivoted_dfs) == 100 * len(
        features
    )
