"""Tests that merging monthly sketches is idempotent and stays within error bounds for any delivery order."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    length,
    lit,
    log2,
    pmod,
    xxhash64,
)

from rxsieve.operators.features.sketches import build_period_profiles
from rxsieve.plans.periods import (
    merge_delivery,
    mergeable_period_profiles,
    open_summary_table,
)
from rxsieve.sources.tables import read_table


def assert_within_bounds(profiles, claims):
    profiles_by_key = {row[:3]: row for row in profiles.collect()}
    within_tolerance = []
    quarters = claims.service_date.map(
        lambda day: f"{day.year}-Q{(day.month + 2) // 3}"
    )
    for entity_type, partner_column in (
        ("prescriber", "pharmacy_id"),
        ("pharmacy", "prescriber_id"),
    ):
        for periods in (quarters, ["all"] * len(claims)):
            for (entity_id, period), group in claims.assign(period=periods).groupby(
                [f"{entity_type}_id", "period"]
            ):
                row = profiles_by_key.pop((entity_type, entity_id, period))
                assert row.total_claims == len(group)
                assert (
                    group.total_cost.min()
                    <= row.approx_median_cost
                    <= group.total_cost.max()
                )
                assert (group.total_cost < row.approx_median_cost).mean() <= 0.51
                assert (group.total_cost > row.approx_median_cost).mean() <= 0.51
                for estimate, exact in zip(
                    row[4:6],
                    (group.member_id.nunique(), group[partner_column].nunique()),
                    strict=True,
                ):
                    assert abs(estimate - exact) <= max(5, 0.2 * exact)
                    within_tolerance.append(
                        abs(estimate - exact) <= max(2, 0.05 * exact)
                    )
    assert not profiles_by_key and sum(within_tolerance) >= 0.95 * len(within_tolerance)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1, 0)])
def test_large_provider_profiles_stay_within_bounds_for_any_delivery_order(
    spark, tmp_path, order
):
    def hash_bucket(salt, bucket_count):
        return pmod(xxhash64("id", lit(salt)), lit(bucket_count))

    claims = spark.range(90_000).select(
        "id",
        hash_bucket("pharmacy", 2).cast("string").alias("pharmacy_id"),
        hash_bucket("member", 40_000).cast("string").alias("member_id"),
        floor(log2(hash_bucket("prescriber", 5000) + 1))
        .cast("string")
        .alias("prescriber_id"),
        date_add(
            lit("2024-11-01").cast("date"), hash_bucket("day", 120).cast("int")
        ).alias("service_date"),
        # Costs increase with each delivery, so a median of medians would be inaccurate.
        (F.pow("id", 2) / 1e6 + hash_bucket("cost", 100)).alias("total_cost"),
    )
    summaries = open_summary_table(spark, str(tmp_path))
    for delivery_index in order:
        merge_delivery(
            summaries,
            f"part {delivery_index}",
            claims.where(floor(col("id") / 30_000) == delivery_index),
        )
    assert_within_bounds(build_period_profiles(summaries.read()), claims.toPandas())
    sketch_size = length("members") + length("partners") + length("costs")
    assert summaries.read().agg(F.max(sketch_size)).first()[0] < 40_000


def test_empty_input_returns_no_profiles(spark, empty_dir):
    assert mergeable_period_profiles(spark, empty_dir, deliveries=2).collect() == []
