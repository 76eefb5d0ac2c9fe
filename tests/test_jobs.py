"""Integration tests that run jobs sequentially as in production, each reading the previous job's output."""

import csv
from pathlib import Path

import pytest

from rxsieve.operators.investigate import explorer
from rxsieve.operators.models.boosted import BoostingSettings
from rxsieve.operators.models.ensemble import EnsembleSettings
from rxsieve.plans import dashboard
from rxsieve.sources.versions import require_latest_version

SMALL_MODEL_SETTINGS = BoostingSettings(tree_count=10)
STRICT_ENSEMBLE_SETTINGS = EnsembleSettings(0.2, 0.7, 0.1, threshold=0.6)


def test_export_is_sorted_by_descending_score_across_files(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    filters = explorer.ClaimFilter(min_score=None, pharmacy_text="ph1")
    dashboard.claims_explorer_export(spark, odd_dir, str(tmp_path), filters=filters)
    files = sorted(
        Path(require_latest_version(spark, str(tmp_path)).path("claims.csv")).glob(
            "part-*"
        )
    )
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    scores = [float(row["ensemble_score"]) for row in rows]
    assert len(files) > 1 and scores == sorted(scores, reverse=True)

    assert (
        len(rows)
        == dashboard.claim_selection_stats(spark, odd_dir, filters=filters)
        .first()
        .claim_count
    )
    assert (
        dashboard.claim_detail(spark, odd_dir, claim_id=rows[0]["claim_id"])
        .first()
        .ensemble_score
        == scores[0]
    )


def test_claim_details_are_independent_of_other_selected_claims(spark, odd_dir, caplog):
    caplog.set_level("INFO", "rxsieve")
    details = {
        row.claim_id: row for row in dashboard.claim_detail(spark, odd_dir).collect()
    }
    explained_id = next(key for key, row in details.items() if row.explanation)
    unexplained_id = next(key for key, row in details.items() if not row.explanation)
    id_filter = explorer.ClaimFilter(
        min_score=None,
        claim_ids=[
            explained_id,
            unexplained_id,
            unexplained_id,
            "unknown",
            f"{unexplained_id} ",
        ],
    )
    assert set(dashboard.claim_detail(spark, odd_dir, filters=id_filter).collect()) == {
        details[explained_id],
        details[unexplained_id],
    }
    assert "'claim_count': 2," in caplog.text
