"""Tests that query plans avoid unnecessary scans and shuffles of large tables."""

import pytest

from rxsieve.catalog import JOBS
from rxsieve.plans.inputs import read_features
from tests.comparing import get_physical_plan


@pytest.mark.parametrize("name", ["daily_quantity_deviation"])
def test_claims_are_not_shuffled_when_only_summary_fits_broadcast_threshold(
    spark, larger_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "60k"})
    plan = get_physical_plan(JOBS[name](spark, larger_dir))
    assert "BuildRight" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["explanation_text", "claim_waterfalls"])
def test_contributions_are_scanned_and_shuffled_once(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert (
        plan.count("contributions.parquet"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 1)


def test_small_cost_rank_table_avoids_shuffling_claims_by_cost(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(read_features(spark, sample_dir)).splitlines()
    assert not [
        line
        for line in plan
        if "Exchange hashpartitioning" in line and "total_cost" in line
    ]
