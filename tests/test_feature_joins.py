"""Tests for the strategies that join profiles and cost ranks to claims at scale, using synthetic data."""

from dataclasses import replace
from itertools import groupby

from rxsieve.operators.features.claim import (
    compute_class_cost_ranks,
    with_broadcast_cost_ranks,
)
from rxsieve.operators.features.table import Profiles, with_features
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import read_tables
from tests.comparing import assert_same_rows


def test_broadcast_cost_ranks_match_regular_join(spark):
    edge_case_expr = "array(null, double('nan'), 0d, -0d, double('inf'))[id % 5]"
    class_expr = "array('A', 'B', null)[id % 3]"
    cost_expr = f"if(id < 60, {edge_case_expr}, id % 700 / 7)"
    columns = "id", f"{class_expr} AS therapeutic_class", f"{cost_expr} AS total_cost"
    claims = materialize(spark.range(3000).selectExpr(*columns))
    ranks = materialize(compute_class_cost_ranks(claims.filter("id % 700 != 99")))
    join_condition = [
        claims[name].eqNullSafe(ranks[name])
        for name in ("therapeutic_class", "total_cost")
    ]
    expected = dict(
        claims.join(ranks, join_condition, "left")
        .select("id", "cost_percentile")
        .collect()
    )
    assert (
        dict(
            with_broadcast_cost_ranks(claims, ranks)
            .select("id", "cost_percentile")
            .collect()
        )
        == expected
    )


def test_large_profile_join_gives_same_features_and_clusters_claims_by_provider_pair(
    spark, odd_dir
):
    claims, drugs, *providers = read_tables(
        spark, odd_dir, "claims", "drug_reference", "prescribers", "pharmacies"
    )
    profiles = Profiles.build(claims, *providers)
    features = with_features(claims, drugs, replace(profiles, are_large=True)).toArrow()
    pairs = [
        tuple(row.values())
        for row in features.select(["prescriber_id", "pharmacy_id"]).to_pylist()
    ]
    assert len(list(groupby(pairs))) == len(set(pairs))
    expected = with_features(claims, drugs, replace(profiles, has_few_costs=False))
    assert_same_rows(features, expected.toArrow())
