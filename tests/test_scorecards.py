"""Tests that multi-detector reports share scans and shuffles of the claims table."""

import pytest
from pyspark.sql import DataFrameWriter

from rxsieve.plans import signals
from tests.comparing import get_physical_plan


def test_signal_yield_for_seven_detectors_scans_claims_at_most_four_times(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(signals.signal_yield_by_type(spark, sample_dir))
    assert 1 <= plan.count("claims.parquet") <= 4


@pytest.mark.parametrize(
    "report", [signals.claim_pattern_flags, signals.signal_yield_by_type]
)
def test_shopping_and_duplication_detectors_share_one_candidate_search(
    spark, sample_dir, configure, monkeypatch, report
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    report(spark, sample_dir)
    assert sum("claims.parquet" in plan for plan in write_plans) == 1


def test_joins_on_claim_id_share_one_claims_shuffle(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(signals.claim_pattern_flags(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(coalesce(claim_id") == 1
