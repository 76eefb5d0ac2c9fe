"""Tests for upserting delivered claims into existing claims, on synthetic data."""

from rxsieve.operators.investigate.changes import upsert_delivery
from rxsieve.sources.folders import materialize
from tests.comparing import measure_shuffle


def test_upsert_does_not_shuffle_unchanged_claims(spark, configure):
    claims_df = materialize(
        spark.range(50_000).selectExpr("string(id) AS claim_id", "0 AS version")
    )
    updates_df = materialize(
        spark.range(49_000, 51_000).selectExpr("string(id) AS claim_id", "1 AS version")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = []
    assert (
        measure_shuffle(
            spark, lambda: rows.extend(upsert_delivery(claims_df, updates_df).collect())
        ).rows
        < 15_000
    )
    assert sorted(rows) == sorted((str(n), int(n >= 49_000)) for n in range(51_000))
