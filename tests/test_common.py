"""Tests that compare the common operators with brute-force implementations on skewed data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from rxsieve.functions.arrays import double_array
from rxsieve.functions.numeric import money_sum
from rxsieve.operators.common import joins, ordered, ranks
from rxsieve.operators.common.components import find_component_roots
from rxsieve.operators.common.joins import join_lookup, bloom_prefilter
from rxsieve.operators.common.search import with_fractional_bucket_index
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import create_literal_df
from tests.comparing import get_physical_plan


def make_skewed_rows(count):
    rng = random.Random(count)
    keys = rng.choices(["hot", None, *"abcdefgh"], weights=[12, 8, *[1] * 8], k=count)
    return [
        (key, rng.choice([None, 1, 1, 1, 2, 3]), row_id, rng.randrange(-50, 50))
        for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize("count", [0, 10, 2000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_sequential_scan_of_sorted_groups(spark, count, keys):
    rows = make_skewed_rows(count)
    measures = {
        "place": ordered.row_index(),
        "sum": ordered.sum_before("value"),
        "max": ordered.max_before("value"),
        "total": ordered.group_sum("value"),
        "previous": ordered.lag_row("id"),
    }
    df = create_literal_df(spark, rows, "key string, day int, id int, value int")
    windowed_df = ordered.with_window_measures(df, keys, ["day", "id"], measures)

    groups, expected = {}, {}
    for key, _, row_id, value in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups.setdefault(key if keys else "all", []).append((row_id, value))
    for group in groups.values():
        values = [value for _, value in group]
        for index, (row_id, _) in enumerate(group):
            previous = (group[index - 1][0],) if index else None
            expected[row_id] = (
                index,
                sum(values[:index]),
                max(values[:index], default=None),
                sum(values),
                previous,
            )
    assert {
        row.id: tuple(row[name] for name in measures) for row in windowed_df.collect()
    } == expected


def test_window_measures_split_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 999)
    )
    windowed_df = ordered.with_window_measures(
        df, ["key"], ["id"], {"place": ordered.row_index()}
    )
    partition_stats = (
        windowed_df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("place"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 30_000 / 5


@pytest.mark.parametrize(
    "at_most, join",
    [(None, "SortMergeJoin"), (200_000, "ShuffledHashJoin"), (10**9, "SortMergeJoin")],
)
def test_lookup_uses_aqe_skew_join_when_broadcast_is_disabled(
    spark, configure, at_most, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    df = spark.range(20_000, numPartitions=8).select(
        when(col("id") % 10 > 0, 0).otherwise(col("id") % 100).alias("key"),
        xxhash64("id").alias("payload"),
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key", at_most=at_most)
    assert len(joined_df.collect()) == 20_000
    assert (
        f"{join}(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(10_000).withColumn("key", col("id") % 2)
    top_df = ranks.top_per_group(df, ["key"], ["id"], 1000, "rank")
    assert "1000, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_ties_get_average_rank(spark):
    fees_df = create_literal_df(spark, [(1.0,), (2.0,), (2.0,), (3.0,)], "fee double")
    assert dict(
        ranks.compute_percentile_ranks(fees_df, [], "fee", "share").collect()
    ) == {1.0: 0.25, 2.0: 0.625, 3.0: 1.0}


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.96, 1.0])
def test_exact_quantile_interpolates_like_numpy(spark, fraction):
    rows = [
        (key, value + row_id % 7 / 8) for key, _, row_id, value in make_skewed_rows(600)
    ] + [("alone", 3.0)]
    df = create_literal_df(spark, rows, "key string, value double")
    expected = {
        key: np.quantile([value for row_key, value in rows if row_key == key], fraction)
        for key, _ in rows
    }
    actual_df = ranks.exact_quantile(df, ["key"], "value", fraction, "quantile")
    assert dict(actual_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "cuts", [[], [2.0], [1.0, 2.0, 2.0, 4.0], [float(cut) for cut in range(7)]]
)
def test_fractional_bucket_index_matches_linear_search(spark, cuts):
    values = [-1.0, 1.0, 2.0, 3.5, 4.0, 9.0]
    df = create_literal_df(spark, [(value,) for value in values], "value double")
    bucketed_df = with_fractional_bucket_index(
        df, double_array(cuts), "value", len(cuts), "place"
    )
    assert dict(bucketed_df.collect()) == {
        value: sum(cut < value for cut in cuts) + (value in cuts) / 2
        for value in values
    }


def test_money_sum_is_exact_and_preserves_fractional_cents(spark):
    amounts_df = create_literal_df(
        spark, [(0.1, 0.001)] * 1000, "dimes double, mills double"
    ).repartition(3)
    dimes, mills = amounts_df.agg(money_sum("dimes"), money_sum("mills")).first()
    assert (dimes, mills) == (100.0, pytest.approx(1.0))


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:350]
    cycle = nodes[350:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise([*cycle, cycle[0]]),
    ]
    roots_df = find_component_roots(
        create_literal_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(roots_df.collect()) == sorted(expected)


def test_distributed_top_n_matches_single_task_result(spark, monkeypatch):
    df = spark.range(50).withColumn("score", col("id") % 7)
    single_task_df = ranks.get_top_rows(df, [-col("score"), "id"], 20, "rank")
    monkeypatch.setattr(ranks, "MAX_GATHERED_ROWS", 10)
    distributed_df = ranks.get_top_rows(df, [-col("score"), "id"], 20, "rank")
    assert (distributed_df.dtypes, sorted(distributed_df.collect())) == (
        single_task_df.dtypes,
        sorted(single_task_df.collect()),
    )


@pytest.mark.parametrize(
    "most_words, most_strangers", [(joins.MAX_FILTER_WORDS, 400), (10, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_strangers
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", most_words)
    df = spark.range(20_000).select("id", nullif("id", lit(0)).alias("key"))
    filtered_df = bloom_prefilter(df, df.filter("id % 10 = 0"), "key")
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") % 10 == 0), count_if(col("id") % 10 != 0)
    ).first()
    assert true_positives == 2000 and false_positives <= most_strangers
    assert "hashpartitioning(key" not in get_physical_plan(filtered_df)
    assert bloom_prefilter(df, df.limit(0), "key").isEmpty()
