"""Tests that graph smoothing converges to the solution of its linear system."""

import random

import numpy as np
import pytest

from rxsieve.operators.common import propagation
from rxsieve.sources.tables import create_literal_df


def test_smoothing_matches_exact_solution_with_split_hub_chain_and_isolated_node(
    spark, monkeypatch
):
    monkeypatch.setattr(propagation, "LINKS_PER_SLOT", 4)
    iterations = []
    original_one_pass = propagation._one_pass
    monkeypatch.setattr(
        propagation,
        "_one_pass",
        lambda *args: iterations.append(1) or original_one_pass(*args),
    )
    rng = random.Random(1)
    weights = np.zeros((30, 30))
    for src, dst in [
        *((0, spoke) for spoke in range(1, 20)),
        *((node, node + 1) for node in range(19, 28)),
    ]:
        weights[src, dst] = weights[dst, src] = rng.randint(1, 9)
    initial_values = [rng.uniform(-1, 2) for _ in range(30)]
    edges = [
        (src, dst, weights[src, dst]) for src, dst in np.argwhere(weights).tolist()
    ]
    tables = (
        create_literal_df(spark, enumerate(initial_values), "node long, own double"),
        create_literal_df(spark, edges, "node long, neighbour long, weight double"),
    )
    actual = sorted(
        propagation.smooth_over_graph(*tables, damping=0.7, tolerance=1e-4).collect()
    )

    assert [row.degree for row in actual] == np.count_nonzero(weights, axis=1).tolist()
    weights[29, 29] = 1
    exact = np.linalg.solve(
        np.eye(30) - 0.7 * weights / weights.sum(axis=1, keepdims=True),
        0.3 * np.array(initial_values),
    )
    np.testing.assert_allclose([row.smoothed for row in actual], exact, atol=1e-4)
    # Without acceleration the error decays by a factor of 0.7 per iteration, requiring about 28 iterations.
    assert len(iterations) <= 14


def test_rejects_damping_factor_of_one(spark):
    with pytest.raises(ValueError, match="below 1"):
        propagation.smooth_over_graph(spark.range(0), spark.range(0), 1.0, 1e-6)
