"""Tests for compressed block joins and their use in computing features for large inputs, on synthetic data."""

from dataclasses import replace

import pytest

from rxsieve.operators.common import blocks, ranks
from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.features.table import (
    Profiles,
    with_features,
    with_in_sample_features,
)
from rxsieve.operators.models.inputs import MODEL_FEATURES
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import read_tables
from tests.comparing import assert_same_rows, get_physical_plan, measure_shuffle


@pytest.fixture(scope="module")
def profiled(spark, odd_dir):
    claims_df, drugs_df, *provider_dfs = read_tables(
        spark, odd_dir, "claims", "drug_reference", "prescribers", "pharmacies"
    )
    return claims_df, drugs_df, Profiles.build(claims_df, *provider_dfs)


@pytest.mark.parametrize(
    "row_count, entry_count", [(500, 60), (3, 60), (0, 60), (500, 0)]
)
def test_block_join_matches_lookup_join_with_null_missing_and_duplicate_keys(
    spark, row_count, entry_count
):
    key_exprs = (
        "array('a', '', null, 'b', 'c')[id % 5] AS first",
        "nullif(id % 7, 0) AS second",
    )
    df = spark.range(row_count).selectExpr(
        "id", *key_exprs, "date_from_unix_date(int(id)) AS day", "id % 2 = 0 AS even"
    )
    entries_df = spark.range(entry_count).filter("id % 5 < 4")
    composite_key_df = entries_df.selectExpr(
        *key_exprs, "id AS entry", "nullif(id, 1) / 3 AS third"
    ).filter("entry % 7 != 3")
    single_key_df = entries_df.selectExpr(
        key_exprs[0], "string(id % 5) AS name"
    ).distinct()
    lookups = [(single_key_df, ["first"]), (composite_key_df, ["first", "second"])]
    expected_df = join_lookup(join_lookup(df, *lookups[0]), *lookups[1])
    actual_df = blocks.lookup_in_blocks(df, lookups, "first", 3)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_block_join_shuffles_less_than_half_the_bytes_of_row_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_exprs = (f"md5(string(pmod(hash(id, {i}), 50))) AS text_{i}" for i in range(8))
    df = materialize(
        spark.range(100_000, numPartitions=2).selectExpr(
            "id % 1000 AS key", *text_exprs
        )
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id / 7 AS value")
    row_shuffle = measure_shuffle(
        spark, lambda: materialize(join_lookup(df, lookup_df, "key"))
    )
    block_shuffle = measure_shuffle(
        spark,
        lambda: materialize(
            blocks.lookup_in_blocks(df, [(lookup_df, ["key"])], "key", 4)
        ),
    )
    assert block_shuffle.bytes < row_shuffle.bytes / 2


@pytest.mark.parametrize("has_few_costs", [True, False])
def test_block_join_produces_same_features_for_large_inputs(profiled, has_few_costs):
    claims_df, drugs_df, profiles = profiled
    actual_df = with_in_sample_features(
        claims_df,
        drugs_df,
        replace(profiles, are_large=True, has_few_costs=has_few_costs),
    )
    expected_df = with_features(claims_df, drugs_df, profiles)
    assert (
        "FlatMapGroupsInArrow" in get_physical_plan(actual_df)
        and actual_df.dtypes == expected_df.dtypes
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_block_join_prunes_unused_columns(profiled):
    (claims_df, drugs_df, profiles), columns = profiled, ["claim_id", *MODEL_FEATURES]
    actual_df = with_in_sample_features(
        claims_df, drugs_df, replace(profiles, are_large=True), columns
    )
    assert not {"diagnosis_desc", "presc_total_cost"} & set(actual_df.columns)
    assert_same_rows(
        actual_df.select(columns).toArrow(),
        with_features(claims_df, drugs_df, profiles).select(columns).toArrow(),
    )


def test_skewed_prescriber_falls_back_to_regular_joins(profiled, monkeypatch):
    claims_df, drugs_df, profiles = profiled
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_GROUP", 5)
    assert "InArrow" not in get_physical_plan(
        with_in_sample_features(claims_df, drugs_df, replace(profiles, are_large=True))
    )


@pytest.mark.parametrize("longest_list", [0, 30, 1000])
def test_list_based_and_rank_based_quantiles_match(spark, monkeypatch, longest_list):
    value_expr = "if(id % 3 = 0 OR id < 4, null, id % 17 / 4) AS value"
    df = materialize(
        spark.range(500).selectExpr("nullif(int(sqrt(id)), 20) AS key", value_expr)
    )
    monkeypatch.setattr(ranks, "MAX_GATHERED_ROWS", longest_list)
    actual_df = ranks.exact_quantile_by_size(
        df, "key", "value", 0.5, "median", df.groupBy("key").count(), "count"
    )
    assert dict(actual_df.collect()) == dict(
        ranks.exact_quantile(df, ["key"], "value", 0.5, "median").collect()
    )
