"""Tests for Shapley values, the explanation cache, what-if scores and explanation text."""

import itertools
import math
import random
from pathlib import Path
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql.functions import col

from rxsieve.functions.text import contains_ignore_case, format_decimal
from rxsieve.operators.explain import interactions, reports, shapley, text
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.inputs import MODEL_FEATURES, Scaling
from rxsieve.operators.models.trees import Node, Trees
from rxsieve.plans import explanations
from rxsieve.sources.tables import create_literal_df, read_table
from rxsieve.sources.versions import read_output
from tests.building import make_claim, make_df, make_random_trees


def coalition_value(trees, known):
    """Return the expected model output given only the feature values in ``known``."""

    def expected_value(node):
        if node.is_leaf:
            return node.leaf_value
        left, right = trees.children(node)
        if node.feature in known:
            return expected_value(
                left if known[node.feature] <= node.threshold else right
            )
        return (
            left.cover * expected_value(left) + right.cover * expected_value(right)
        ) / node.cover

    return sum(map(expected_value, trees.roots))


def brute_force_shapley(trees, row):
    """Return each feature's marginal contribution averaged over all feature orderings."""
    coalitions = [
        frozenset(names)
        for size in range(len(row) + 1)
        for names in itertools.combinations(row, size)
    ]
    values = {
        names: coalition_value(trees, {name: row[name] for name in names})
        for names in coalitions
    }
    return {
        feature: sum(
            (values[names | {feature}] - values[names])
            / (len(row) * math.comb(len(row) - 1, len(names)))
            for names in coalitions
            if feature not in names
        )
        for feature in row
    }


def brute_force_interaction(trees, row, first, second):
    """Return the SHAP interaction value of two features (half their Shapley interaction index)."""
    other_features = [name for name in row if name not in (first, second)]

    def value_with(*names):
        return coalition_value(trees, {name: row[name] for name in names})

    return sum(
        (
            value_with(*known, first, second)
            - value_with(*known, first)
            - value_with(*known, second)
            + value_with(*known)
        )
        / (2 * (len(other_features) + 1) * math.comb(len(other_features), size))
        for size in range(len(other_features) + 1)
        for known in itertools.combinations(other_features, size)
    )


def make_chain_tree(features):
    """Build a tree that splits on each feature in turn, so its deepest paths contain every feature."""
    nodes = [Node.leaf(2 * len(features), 0, len(features), 1, 2.0)]
    for depth, feature in enumerate(features):
        internal_node = Node.leaf(2 * depth, 0, depth, cover=len(features) + 1 - depth)
        internal_node = internal_node.split(feature, 0.2, 2 * depth + 1, 2 * depth + 2)
        nodes += [internal_node, Node.leaf(2 * depth + 1, 0, depth + 1, 1, depth / 10)]
    return nodes


def explain_sample_rows(spark, nodes, features):
    rng, trees = random.Random(5), Trees.of(nodes)
    thresholds = [node.threshold for node in nodes if not node.is_leaf]
    values = thresholds + [rng.uniform(-0.2, 2) for _ in thresholds]
    rows = {f"C{n}": {name: rng.choice(values) for name in features} for n in range(12)}
    schema = "claim_id string, " + ", ".join(f"{name} double" for name in features)
    inputs = create_literal_df(
        spark, [(claim_id, *row.values()) for claim_id, row in rows.items()], schema
    )
    return (
        trees,
        rows,
        shapley.explain(inputs, BoostedModel(trees, Scaling.identity(features))),
    )


@pytest.mark.parametrize(
    "nodes, feature_count",
    [
        (make_random_trees(random.Random(2), MODEL_FEATURES[:5], 10, 6), 6),
        (make_chain_tree(MODEL_FEATURES[:10]), 10),
    ],
    ids=["repeated and unused features", "a path too long to tabulate"],
)
def test_contributions_match_brute_force_shapley(spark, nodes, feature_count):
    trees, rows, explained = explain_sample_rows(
        spark, nodes, MODEL_FEATURES[:feature_count]
    )
    for actual in explained.collect():
        row = rows[actual.claim_id]
        assert actual.contributions.asDict() == pytest.approx(
            brute_force_shapley(trees, row), abs=1e-12
        )
        assert (actual.base_value, actual.margin) == pytest.approx(
            (coalition_value(trees, {}), coalition_value(trees, row)), abs=1e-12
        )
        assert actual.raw_values.asDict() == row


def test_summary_lists_top_contributions_and_sums_to_margin(spark):
    features = MODEL_FEATURES[:8]
    _, _, explained = explain_sample_rows(
        spark, make_random_trees(random.Random(4), features[:4], 5, 3), features
    )
    reasons = reports.summarise_top_contributions(explained, 5).toArrow().to_pandas()
    expected = reports.get_top_contributions(
        shapley.unpivot_contributions(explained), 5
    ).select("claim_id", "contribution_rank", "feature")
    assert sorted(
        reasons[["claim_id", "reason_rank", "feature"]].itertuples(index=False)
    ) == sorted(expected.collect())
    for _, group in reasons.groupby("claim_id"):
        margin = group.contribution.sum() + group.other_contributions + group.base_value
        assert list(group.xgb_probability) == pytest.approx(
            [1 / (1 + math.exp(-value)) for value in margin]
        )


def test_sampled_importance_matches_mean_over_stored_sample(spark, odd_dir, tmp_path):
    sample_dir = str(tmp_path / "sample")
    cache_dir = str(tmp_path / "all")
    estimates = explanations.sampled_feature_importance(
        spark, odd_dir, sample_dir, sample_size=120
    ).collect()
    sampled_ids = [
        row.claim_id for row in read_output(spark, sample_dir, "explanations").collect()
    ]
    contributions = (
        explanations.explain_all_claims(spark, odd_dir, cache_dir)
        .toArrow()
        .to_pandas()
        .set_index("claim_id")
    )
    means = contributions.loc[sampled_ids, list(MODEL_FEATURES)].abs().mean()
    assert len(set(sampled_ids)) == 120 and {row.sample_size for row in estimates} == {
        120
    }
    assert {
        row.feature: row.mean_abs_contribution for row in estimates
    } == pytest.approx(means.to_dict())
    by_rank = sorted(estimates, key=lambda row: row.importance_rank)
    assert by_rank == sorted(
        estimates, key=lambda row: (-row.mean_abs_contribution, row.feature)
    )


def test_scenarios_are_scored_with_all_other_features_at_zero(spark, sample_dir):
    scenarios = explanations.what_if_scenarios(spark, sample_dir).toArrow().to_pandas()
    grid_columns = list(scenarios.columns[:8])
    assert len(scenarios) == len(scenarios.drop_duplicates(grid_columns)) == 52_800
    trees = Trees.from_table(read_table(spark, sample_dir, "model_nodes"), "boosted")
    for row in scenarios.sample(300, random_state=0).to_dict("records"):
        margin = coalition_value(trees, dict.fromkeys(MODEL_FEATURES, 0) | row)
        assert row["xgb_probability"] == pytest.approx(
            1 / (1 + math.exp(-margin)), abs=1e-12
        )
    tier_names = ["Low", "Medium", "High", "Critical"]
    tiers = pd.cut(
        scenarios.xgb_probability, [0, 0.3, 0.6, 0.8, 2], right=False, labels=tier_names
    )
    assert list(scenarios.risk_tier) == list(tiers)


def test_explanation_text_format(spark):
    contributions = [
        ("cost_vs_awp_ratio", 2.5, 1.2),
        ("presc_cost_peer_zscore", -0.04, -0.5),
        ("is_weekend", 1.0, 0.0),
    ]
    rows = [
        {
            "claim_id": "C1",
            "feature": feature,
            "raw_value": value,
            "contribution": contribution,
            "base_value": -3.0,
        }
        for feature, value, contribution in contributions
    ]
    claims = make_df(spark, "claim_history", [make_claim("C1", total_cost=1234.5)])
    result = text.explanation_text(
        make_df(spark, "contributions", rows * 2),
        claims,
        labels={"is_weekend": "day off"},
    )
    assert result.first().explanation.split("\n") == [
        "**Claim C1** — Examplol 5 mg ($1,234.50)",
        "",
        "This claim was flagged because:",
        "  • The **cost vs awp ratio** (2.50x) strongly increases the risk score",
        "  • The **presc cost peer zscore** (-0.0σ) moderately decreases the risk score",
        "  • The **day off** (Yes) slightly decreases the risk score",
        "",
        "_Base risk score: -3.000_",
    ]


def test_labels_only_change_feature_names(spark, odd_dir):
    labels = {name: f"input {index}" for index, name in enumerate(MODEL_FEATURES)}
    expected = dict(explanations.explanation_text(spark, odd_dir).collect())
    for name, label in labels.items():
        default_label = name.replace("_", " ")
        expected = {
            key: value.replace(f"**{default_label}**", f"**{label}**")
            for key, value in expected.items()
        }
    assert (
        dict(explanations.explanation_text(spark, odd_dir, labels=labels).collect())
        == expected
    )


@pytest.mark.parametrize(
    "pattern, style",
    [("0", ".0f"), ("0.0", ".1f"), ("#,##0.00", ",.2f"), ("0.000", ".3f")],
)
def test_format_decimal_matches_python_format(spark, pattern, style):
    values = [n / 2000 for n in range(-6000, 6000)] + [-0.0, 1234567.125, 1e15]
    df = create_literal_df(spark, [(value,) for value in values], "value double")
    formatted = df.select(format_decimal(col("value"), pattern))
    assert [row[0] for row in formatted.collect()] == [
        format(value, style) for value in values
    ]


@pytest.mark.parametrize(
    "search, found",
    [("É", ["émile"]), ("e", ["émile"]), (".", ["a.b"]), ("\\Q (", ["x\\q (y"])],
)
def test_search_is_literal_and_ignores_case_but_not_accents(spark, search, found):
    names = create_literal_df(
        spark, [("émile",), ("a.b",), ("x\\q (y",), (None,)], "name string"
    )
    assert [
        row.name for row in names.where(contains_ignore_case("name", search)).collect()
    ] == found


@pytest.mark.parametrize("tabulated", [0, shapley.MAX_TABULATED_FEATURES])
def test_interactions_match_brute_force(spark, monkeypatch, tabulated):
    monkeypatch.setattr(shapley, "MAX_TABULATED_FEATURES", tabulated)
    rng = random.Random(2)
    features = MODEL_FEATURES[:6]
    trees = Trees.of(make_random_trees(rng, features[:5], 6, 5))
    rows = [{name: rng.uniform(-0.2, 2) for name in features} for _ in range(12)]
    flagged = [row for row in rows if coalition_value(trees, row) >= 0]
    inputs = create_literal_df(
        spark,
        [row.values() for row in rows],
        ", ".join(f"{name} double" for name in features),
    )
    actual = interactions.compute_feature_interactions(
        inputs, BoostedModel(trees, Scaling.identity(features))
    ).collect()

    def compute_means(pair):
        all_values, flagged_values = (
            [brute_force_interaction(trees, row, *pair) for row in subset]
            for subset in (rows, flagged)
        )
        return fmean(map(abs, all_values)), fmean(all_values), fmean(flagged_values)

    expected = {
        pair: compute_means(pair)
        for pair in itertools.combinations(sorted(features), 2)
    }
    ranked = sorted(expected, key=lambda pair: (-round(expected[pair][0], 9), pair))
    assert 0 < len(flagged) < len(rows)
    assert list(map(tuple, actual)) == [
        pytest.approx((*pair, *expected[pair], rank), abs=1e-12)
        for rank, pair in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize("tables, has_means", [("odd_dir", True), ("empty_dir", False)])
def test_all_630_pairs_are_ranked(spark, request, tables, has_means):
    rows = explanations.feature_interactions(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert [row.interaction_rank for row in rows] == list(range(1, 631))
    assert {row.mean_abs_interaction is not None for row in rows} == {has_means}
