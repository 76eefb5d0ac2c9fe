"""Tests for computing feature means and standard deviations, using wide synthetic data."""

import pytest

from rxsieve.operators.models.inputs import Scaling


def test_fit_keeps_aggregations_within_codegen_field_limit(spark, monkeypatch):
    features = [f"feature_{index}" for index in range(40)]
    df = spark.range(2).selectExpr(
        *(f"double(id * {2 * index}) AS {name}" for index, name in enumerate(features))
    )
    original_agg, agg_dfs = type(df).agg, []
    monkeypatch.setattr(
        type(df),
        "agg",
        lambda *args: agg_dfs.append(result := original_agg(*args)) or result,
    )
    scaling = Scaling.fit(df, features)
    assert scaling.means == scaling.deviations == pytest.approx(list(range(40)))
    assert all(
        5 * len(agg_df.columns) <= int(spark.conf.get("spark.sql.codegen.maxFields"))
        for agg_df in agg_dfs
    )
