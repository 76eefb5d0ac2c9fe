"""Tests for isolation forest subsampling, using synthetic data."""

from rxsieve.operators.models.forest import ForestSettings, fit_forest
from rxsieve.operators.models.inputs import Scaling
from rxsieve.sources.folders import materialize
from tests.comparing import measure_shuffle


def test_only_sampled_claims_are_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = materialize(
        spark.range(50_000).selectExpr("string(id) AS claim_id", "id / 7 AS value")
    )
    settings = ForestSettings(tree_count=4, claims_per_tree=16)
    assert (
        measure_shuffle(
            spark, lambda: fit_forest(inputs, Scaling.identity(["value"]), settings)
        ).rows
        < 1000
    )
