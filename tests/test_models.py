"""Tests for sampling, oversampling, both models and the ensemble, using synthetic data with known results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from rxsieve.functions.draws import uniform
from rxsieve.operators.models import boosted, forest, sampling
from rxsieve.operators.models.ensemble import EnsembleSettings, with_ensemble
from rxsieve.operators.models.inputs import Scaling
from rxsieve.operators.models.trees import Trees
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import create_literal_df

FEATURES = ["cost_vs_awp_ratio", "quantity_vs_typical", "is_controlled", "is_specialty"]
SMALL_MODEL_SETTINGS = boosted.BoostingSettings(tree_count=4, max_depth=3)


@pytest.fixture(scope="module")
def table():
    """Build claims with 5% high-cost anomalies, one constant feature and many duplicate feature vectors."""
    rng = np.random.default_rng(0)
    anomalous = np.arange(1003) % 20 == 0
    values = np.column_stack(
        [rng.normal(size=(1003, 2)), rng.integers(2, size=1003), np.ones(1003)]
    )
    values[1::4] = 0, 0, 0, 1
    values[anomalous, 0] += 9
    return pd.DataFrame(values, columns=FEATURES).assign(
        is_anomaly=anomalous, claim_id=[f"C{n}" for n in range(1003)]
    )


@pytest.fixture(scope="module")
def inputs(spark, table):
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def scaling(inputs):
    return Scaling.fit(inputs)


def test_stratified_split_has_exact_proportions_and_is_deterministic_per_seed(inputs):
    split = sampling.stratified_split(inputs).collect()
    assert Counter(row[1:] for row in split) == {
        (False, "train", 1.0): 762,
        (False, "test", 1.0): 190,
        (True, "train", 762 / 41): 41,
        (True, "test", 762 / 41): 10,
    }
    assert sorted(
        sampling.stratified_split(inputs.orderBy(desc("claim_id"))).collect()
    ) == sorted(split)
    assert sorted(sampling.stratified_split(inputs, seed=7).collect()) != sorted(split)


@pytest.mark.parametrize("claims", [1003, 3])
def test_folds_differ_by_at_most_one_claim_per_label(inputs, claims):
    sizes = Counter(
        sampling.with_folds(inputs.limit(claims), 5)
        .select("is_anomaly", "fold")
        .collect()
    )
    assert sizes.total() == claims and {fold for _, fold in sizes} <= {1, 2, 3, 4, 5}
    for label in (False, True):
        assert np.ptp([sizes[label, fold] for fold in range(1, 6)]) <= 1


@pytest.mark.parametrize("size, drawn", [(100, 100), (5000, 1003)])
def test_sample_has_requested_size_capped_at_row_count(inputs, size, drawn):
    sample = dict(sampling.sample_claim_ids(inputs, size).collect())
    assert sorted(sample.values()) == list(range(1, drawn + 1))


def test_isolation_trees_are_well_formed(table):
    trees = Trees.of(
        forest.build_isolation_tree(
            1, table[FEATURES].to_numpy()[:256], FEATURES, seed=0
        )
    )
    assert [root.cover for root in trees.roots] == [256]
    for node in trees.nodes.values():
        assert (
            node.cover > 0 and node.node_depth <= 8 and node.feature != "is_specialty"
        )
        assert (
            node.is_leaf
            or sum(child.cover for child in trees.children(node)) == node.cover
        )


def test_forest_flags_outliers_without_labels_and_round_trips(
    spark, inputs, scaling, table, tmp_path
):
    model, raw_scores = forest.train_forest(inputs.drop("is_anomaly"), scaling)
    scores = table.merge(model.with_verdict(raw_scores).toArrow().to_pandas())
    assert model.cutoff == pytest.approx(scores.raw_score.quantile(0.96))
    assert (
        scores.if_prediction.sum() == 41
        and scores.is_anomaly[scores.if_prediction == 1].mean() > 0.7
    )
    assert (scores.if_anomaly_score.min(), scores.if_anomaly_score.max()) == (0, 1)
    assert scores.raw_score[1::4].nunique() == 1

    model.save(spark, str(tmp_path))
    assert forest.Forest.load(spark, str(tmp_path)) == model
    assert forest.train_forest(inputs.repartition(3), scaling)[0] == model


@pytest.mark.parametrize("claims", [0, 1])
def test_forest_trained_on_too_few_claims_flags_nothing(inputs, scaling, claims):
    model, raw_scores = forest.train_forest(
        inputs.limit(claims), scaling, forest.ForestSettings(tree_count=3)
    )
    assert [row[1:] for row in model.with_verdict(raw_scores).collect()] == [
        (0.5, 0.0, 0)
    ] * claims


def test_node_table_scores_match_mllib(spark, inputs, scaling):
    df = inputs.withColumn("features", array_to_vector(array(scaling.columns())))
    df = df.withColumn(
        "label", (col("cost_vs_awp_ratio") > col("quantity_vs_typical")).cast("double")
    )
    mllib_model = GBTClassifier(maxIter=4, maxDepth=4, subsamplingRate=0.8, seed=1).fit(
        df
    )
    model = boosted.from_mllib(spark, mllib_model, scaling)
    abs_error = F.abs(col("xgb_probability") - vector_to_array(col("probability"))[1])
    assert (
        model.with_scores(mllib_model.transform(df)).agg(F.max(abs_error)).first()[0]
        < 1e-12
    )
    for node in model.trees.nodes.values():
        assert (
            node.is_leaf
            or sum(child.cover for child in model.trees.children(node)) == node.cover
        )


def test_classifier_fits_on_training_split_only_and_round_trips(
    spark, inputs, scaling, tmp_path
):
    split = materialize(sampling.with_split(inputs))
    model = boosted.train_classifier(split, scaling, SMALL_MODEL_SETTINGS)
    assert (
        model.metrics["f1_score"] > 0.9
        and model.metrics["true_positives"] + model.metrics["false_negatives"] == 10
    )
    ranking = model.importance_table(spark).collect()
    assert (
        ranking[0].feature == "cost_vs_awp_ratio"
        and model.importances["is_specialty"] == 0
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)

    model.save(spark, str(tmp_path))
    assert boosted.BoostedModel.load(spark, str(tmp_path)) == model
    flipped_test_labels = split.withColumn(
        "is_anomaly", col("is_anomaly") == sampling.is_training()
    ).repartition(3)
    assert (
        boosted.train_classifier(
            flipped_test_labels, scaling, SMALL_MODEL_SETTINGS
        ).trees
        == model.trees
    )


def test_trees_are_independent_of_default_parallelism(spark):
    random_features = {name: uniform(0, name, "id") for name in FEATURES}
    claims = spark.range(45_000).withColumns(
        {**random_features, "claim_id": col("id").cast("string")}
    )
    labelled = materialize(
        claims.withColumn(
            "is_anomaly", uniform(0, "label", "id") < col(FEATURES[0]) / 10
        )
    )
    jvm_conf = spark.sparkContext._jsc.sc().conf()
    trees = []
    try:
        for parallelism in (1, 4):
            jvm_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            trees.append(
                boosted.fit_boosted(
                    labelled, Scaling.identity(FEATURES), SMALL_MODEL_SETTINGS
                ).trees
            )
    finally:
        jvm_conf.remove("spark.default.parallelism")
    assert trees[0] == trees[1]


def test_training_rows_are_capped_by_stratified_sampling(inputs, scaling):
    sample = sorted(sampling.stratified_sample(inputs, 200).collect())
    assert Counter(row.is_anomaly for row in sample) == {False: 190, True: 10}
    assert (
        sorted(sampling.stratified_sample(inputs.repartition(3), 200).collect())
        == sample
    )

    settings = replace(SMALL_MODEL_SETTINGS, max_training_rows=200, row_share=1.0)
    model = boosted.fit_boosted(inputs, scaling, settings)
    assert {root.cover for root in model.trees.roots} == {190 + 57}
    assert boosted.BoostingSettings(**model.settings) == settings


def test_classifier_trained_without_positive_labels_flags_nothing(inputs, scaling):
    model = boosted.fit_boosted(
        inputs.where("not is_anomaly"), scaling, SMALL_MODEL_SETTINGS
    )
    assert model.with_scores(inputs).select("xgb_prediction").distinct().collect() == [
        (0,)
    ]


def test_trees_with_empty_subsample_are_dropped(inputs, scaling):
    two_claims = inputs.where("claim_id in ('C0', 'C1')")
    model = boosted.fit_boosted(
        two_claims, scaling, replace(SMALL_MODEL_SETTINGS, tree_count=8, row_share=0.3)
    )
    assert 0 < len(model.trees.roots) < 8 and all(
        node.cover for node in model.trees.nodes.values()
    )


def test_rejects_node_table_without_boosted_model(spark):
    with pytest.raises(ValueError, match="no model boosted"):
        boosted.BoostedModel.from_nodes(Trees.of([]).to_table(spark, "boosted"))


def test_rejects_model_too_large_to_send_to_tasks():
    with pytest.raises(ValueError, match="nodes"):
        replace(SMALL_MODEL_SETTINGS, max_depth=25)


def test_risk_tier_upper_bounds_are_inclusive(spark):
    tiers = {
        -0.01: None,
        0.0: "Low",
        0.3: "Low",
        0.5: "Medium",
        0.6: "Medium",
        0.8: "High",
    }
    tiers |= {1.01: "Critical", 1.2: None}
    scores = create_literal_df(
        spark,
        [(score, score, 0) for score in tiers],
        "if_anomaly_score double, xgb_probability double, rule_flags_count int",
    )
    blended = with_ensemble(scores, EnsembleSettings(0.1, 0.9, 0.0))
    assert blended.select(
        "rule_score", "ensemble_score", "ensemble_prediction", "risk_tier"
    ).collect() == [
        (0.0, score, int(score >= 0.5), tier) for score, tier in tiers.items()
    ]


@pytest.mark.parametrize("rules_weight", [0.19, 0.21, float("nan")])
def test_ensemble_weights_must_sum_to_one(rules_weight):
    EnsembleSettings(rules_weight=0.205)
    with pytest.raises(ValueError, match="add up"):
        EnsembleSettings(rules_weight=rules_weight)


def test_stabilised_scaling_ignores_floating_point_noise():
    first = Scaling(
        ["a", "b", "constant"], [0.1 + 0.2, 1e-17, 5.0], [0.3980127226908994, 0.5, 0.0]
    )
    second = Scaling(
        ["a", "b", "constant"],
        [0.3, -1e-17, 5.0],
        [0.3980127226908993, 0.49999999999999994, 0.0],
    )
    assert first.stabilised() == second.stabilised()
    assert first.stabilised().standardise_one("a", np.array([1.0])) == pytest.approx(
        [0.7 / 0.3980127226908994]
    )
