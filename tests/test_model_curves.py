"""Tests that partial dependence curves and counterfactuals match brute-force rescoring at every grid value."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from rxsieve.operators.evaluation.metrics import model_report
from rxsieve.operators.explain.partial_dependence import (
    compute_partial_dependence,
    find_counterfactuals,
)
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.inputs import Scaling
from rxsieve.operators.models.sampling import is_training, with_split
from rxsieve.operators.models.trees import Trees
from rxsieve.plans import explanations, scoring
from rxsieve.plans.inputs import read_model, read_training_inputs
from tests.building import make_random_trees

SCALING = Scaling(
    ["a", "b", "c", "unused"], [0.0, 1.0, -1.0, 0.0], [1.0, 2.0, 0.5, 1.0]
)
MODEL = BoostedModel(
    Trees.of(make_random_trees(random.Random(3), ["a", "b", "c"], 12, 4)), SCALING
)


def reference_margins(model, table):
    """Compute each row's margin by traversing every tree node by node."""
    scaled = model.scaling.standardise(
        table.select(list(model.scaling.features)).columns
    )
    margins = np.zeros(len(table))
    queue = [(root, np.arange(len(table))) for root in model.trees.roots]
    for node, indices in queue:
        margins[indices] += node.leaf_value
        if not node.is_leaf:
            goes_left = scaled[node.feature][indices] <= node.threshold
            queue += zip(
                model.trees.children(node),
                (indices[goes_left], indices[~goes_left]),
                strict=True,
            )
    return margins


def average_precision(scores, labels):
    return np.mean([labels[scores >= score].mean() for score in scores[labels]])


def assert_curve_point(model, table, point):
    perturbed = table.drop_columns(point.feature).append_column(
        point.feature, [np.full(len(table), point.feature_value)]
    )
    margins = reference_margins(model, perturbed)
    expected = (
        len(table),
        margins.mean(),
        np.mean(1 / (1 + np.exp(-margins))),
        np.sum(margins.round(12) >= 0),
    )
    assert point[3:] == pytest.approx(expected, abs=1e-10)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    features = pa.table(
        {
            name: rng.normal(mean + 0.5, 1, 4000)
            for name, mean in zip(SCALING.features, SCALING.means)
        }
    )
    noisy_margins = reference_margins(MODEL, features) + rng.normal(0, 1, 4000)
    claims = features.append_column("claim_id", [list(map(str, range(4000)))])
    return claims.append_column(
        "is_anomaly", [noisy_margins > np.quantile(noisy_margins, 0.85)]
    )


@pytest.fixture(scope="module")
def sample_inputs(spark, sample_dir):
    return read_training_inputs(spark, sample_dir)[0]


def test_partial_dependence_matches_rescoring_including_at_split_thresholds(
    spark, table
):
    thresholds = [
        node.threshold for node in MODEL.trees.nodes.values() if node.feature == "a"
    ]
    grid = {
        "a": thresholds,
        "b": [9.0, 2.0, 2.0, -9.0, 2.5],
        "c": [-0.7],
        "unused": [0, 1],
    }
    points = sorted(
        compute_partial_dependence(
            spark.createDataFrame(table).repartition(3), MODEL, grid
        ).collect()
    )
    for point in points:
        assert_curve_point(MODEL, table, point)
    assert [point[1:3] for point in points if point.feature == "b"] == [
        (1, -9.0),
        (2, 2.0),
        (3, 2.5),
        (4, 9.0),
    ]
    assert len(points) == len(thresholds) + 7 and points[-1][3:] == points[-2][3:]
    assert (
        compute_partial_dependence(
            spark.createDataFrame(table).limit(0), MODEL, grid
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="features"):
        compute_partial_dependence(
            spark.createDataFrame(table), MODEL, {"unknown": [1]}
        )


def test_counterfactuals_match_exhaustive_search(spark, table):
    flagged = table.filter(reference_margins(MODEL, table) >= 0)[:300]
    grid = {"a": np.arange(-2, 3, 0.25).tolist(), "b": [0.0, 3.0, 9.0], "unused": [1.0]}
    expected = {}
    for feature, values in grid.items():
        variants = (
            flagged.drop_columns(feature).append_column(
                feature, [[value] * len(flagged)]
            )
            for value in values
        )
        risks_by_claim = np.transpose(
            [
                1 / (1 + np.exp(-reference_margins(MODEL, variant)))
                for variant in variants
            ]
        )
        for row, risks in zip(flagged.to_pylist(), risks_by_claim, strict=True):
            candidates = zip(values, risks, strict=True)
            below_threshold = [
                (abs(value - row[feature]), value, risk)
                for value, risk in candidates
                if risk < 0.5
            ]
            _, *nearest = min(below_threshold, default=[None] * 3)
            expected[row["claim_id"], feature] = pytest.approx(
                (row[feature], *nearest, risks.min())
            )
    actual = find_counterfactuals(spark.createDataFrame(flagged), MODEL, grid).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert 0 < sum(row.tipping_value is not None for row in actual) < 2 * len(flagged)


def test_saved_classifier_what_if_curves_match_rescoring(
    spark, sample_dir, sample_inputs
):
    points = sorted(explanations.what_if_curves(spark, sample_dir).collect())
    assert len(points) == 2120
    model = read_model(BoostedModel, spark, sample_dir)
    inputs = sample_inputs.toArrow()
    # Curves are piecewise constant, so it is enough to check the points on either side of each step.
    for point, next_point in zip(points, [*points[1:], points[0]], strict=True):
        if (point.feature, point.mean_margin) != (
            next_point.feature,
            next_point.mean_margin,
        ):
            assert_curve_point(model, inputs, point)
            assert_curve_point(model, inputs, next_point)
