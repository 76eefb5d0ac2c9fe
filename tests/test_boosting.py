"""Tests for gradient boosting on synthetic data with a known target function."""

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD, cloudpickle
from rxsieve.operators.models.boosted import BoostingSettings, fit_boosted
from rxsieve.operators.models.inputs import Scaling
from rxsieve.sources.folders import materialize

FEATURES = ["first", "second", "third"]
SETTINGS = BoostingSettings(
    tree_count=30, row_share=1.0, oversample_to=0, max_training_rows=None
)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(3000, 3))
    labels = (
        values[:, 0] * values[:, 1] + values[:, 2] + rng.normal(size=3000) / 3 > 1.5
    )
    return pd.DataFrame(values, columns=FEATURES).assign(
        is_anomaly=labels, claim_id=[f"C{n}" for n in range(3000)]
    )


@pytest.fixture(scope="module")
def fitted(spark, table):
    """Return the fitted model and the number of Spark jobs run during training."""
    train_df = materialize(spark.createDataFrame(table))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "fit")
    try:
        model = fit_boosted(train_df, Scaling.identity(FEATURES), SETTINGS)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return model, len(sc.statusTracker().getJobIdsForGroup("fit"))


def test_fit_runs_about_one_job_per_tree(fitted):
    model, job_count = fitted
    assert (
        len(model.trees.roots)
        == SETTINGS.tree_count
        <= job_count
        < 2 * SETTINGS.tree_count
    )
    assert (
        max(node.node_depth for node in model.trees.nodes.values())
        == SETTINGS.max_depth
    )


def test_leaf_values_match_newton_step_given_previous_trees(fitted, table):
    trees = fitted[0].trees
    columns = {name: table[name].to_numpy() for name in FEATURES}
    labels = table.is_anomaly.to_numpy()
    margins = np.zeros(len(table))
    weights = np.where(labels, (~labels).sum() / labels.sum(), 1.0)
    leaf_id_trees = trees.with_leaf_values(lambda leaf: leaf.node_id)
    for root in trees.roots:
        probs = 1 / (1 + np.exp(-margins))
        leaf_ids = leaf_id_trees.leaf_values(root, columns)
        gradients = weights * (probs - labels)
        hessians = weights * probs * (1 - probs)
        for leaf in map(trees.nodes.get, set(leaf_ids)):
            leaf_mask = leaf_ids == leaf.node_id
            newton_step = (
                -SETTINGS.learning_rate
                * gradients[leaf_mask].sum()
                / (hessians[leaf_mask].sum() + 1)
            )
            assert (leaf.cover, leaf.leaf_value) == (
                leaf_mask.sum(),
                pytest.approx(newton_step, abs=1e-6),
            )
        margins += trees.leaf_values(root, columns)
    assert ((margins > 0) == labels).mean() > 0.9


def test_task_closures_do_not_serialize_trainer_code(spark, table, monkeypatch):
    closure_sizes = []
    original_map_partitions = RDD.mapPartitions

    def record_closure_size(rdd, func, *args):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return original_map_partitions(rdd, func, *args)

    monkeypatch.setattr(RDD, "mapPartitions", record_closure_size)
    stump_settings = BoostingSettings(tree_count=15, max_depth=1, oversample_to=0)
    fit_boosted(
        materialize(spark.createDataFrame(table)),
        Scaling.identity(FEATURES),
        stump_settings,
    )
    assert (
        len(closure_sizes) > stump_settings.tree_count
        and np.median(closure_sizes) < 5000
    )
