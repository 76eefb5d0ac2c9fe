"""Members and drugs that share a state row are still evaluated independently."""

import pytest

from rxsieve.streaming import refills
from rxsieve.streaming.shards import MIN_SHARDS, resolve_shard_count
from tests.building import (
    make_claim,
    make_edge_case_tables,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql


def test_state_row_count_is_bounded_by_shard_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "claims": [
                make_claim(f"C{n}", n % 7, member_id=f"M{n // 2}") for n in range(2000)
            ]
        },
    )
    assert (
        refills.stream_early_refills(spark, data_dir, f"{tmp_path}/output").count()
        == 1000
    )
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/output/checkpoint").count()
        <= MIN_SHARDS
    )


def test_alerts_match_reference_with_single_shard(spark, tmp_path):
    hot_key_claims = [
        make_claim(f"crowd{n}", n * 7 % 500, member_id="crowd", days_supply=n % 5)
        for n in range(500)
    ]
    rows = [*make_edge_case_tables(seed=1)["claims"], *hot_key_claims]
    for part in range(3):
        write_parquet_file(
            tmp_path / "claims.parquet" / f"{part}.parquet", "claims", rows[part::3]
        )
    alerts = refills.stream_early_refills(
        spark, str(tmp_path), f"{tmp_path}/output", bytes_per_batch=1, shards=1
    )
    assert_matches_reference_sql(alerts, "early_refills", str(tmp_path))


def test_shard_count_cannot_change_after_first_run(spark, tmp_path):
    folder = str(tmp_path)
    assert (
        resolve_shard_count(spark, folder, folder, 7)
        == resolve_shard_count(spark, folder, folder)
        == 7
    )
    with pytest.raises(ValueError, match="began with 7"):
        resolve_shard_count(spark, folder, folder, 8)


def test_rejects_legacy_unsharded_checkpoint(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="not sharded"):
        resolve_shard_count(spark, str(tmp_path), str(tmp_path))
