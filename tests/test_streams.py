"""Streaming and incremental jobs match a full batch run, regardless of arrival order or restarts."""

import random
import shutil

import pytest
from pyspark.sql.functions import col, lit, nullif
from rxsieve.operators.features.table import Profiles
from rxsieve.plans import refresh
from rxsieve.sources.schemas import CLAIMS
from rxsieve.streaming import live_scores, refills, upserts
from tests.building import (
    make_claim,
    csv_line,
    make_feed_row,
    make_df,
    make_edge_case_tables,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, count_rows_read

ONE_FILE_PER_BATCH = 1


def test_late_fills_update_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*claims):
        write_parquet_file(
            tmp_path / "claims.parquet" / f"{claims[0]['claim_id']}.parquet",
            "claims",
            list(claims),
        )
        alerts = refills.stream_early_refills(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return {row.claim_id: row.previous_claim_id for row in alerts.collect()}

    assert (
        ingest_and_get_alerts(
            make_claim("ancient", -2000), make_claim("long", -600, days_supply=999)
        )
        == {}
    )
    assert ingest_and_get_alerts(make_claim("refill", 20)) == {"refill": "long"}
    assert ingest_and_get_alerts(make_claim("late", 10)) == {
        "late": "long",
        "refill": "late",
    }
    assert ingest_and_get_alerts(make_claim("short", 15, days_supply=2)) == {
        "late": "long",
        "short": "late",
    }


def test_upsert_ignores_late_arriving_older_version(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"claims": [make_claim("known"), make_claim("untouched")]}
    )
    output_dir = str(tmp_path / "output")
    header = ",".join(CLAIMS.names)
    batches = [
        [
            make_feed_row(1, header),
            make_feed_row(9, csv_line(make_claim("known", copay=None))),
            make_feed_row(10, "cut,off"),
        ],
        [
            make_feed_row(5, csv_line(make_claim("known", copay=1.0))),
            make_feed_row(6, csv_line(make_claim("new"))),
        ],
    ]
    for batch_id, feed_rows in enumerate(batches):
        write_parquet_file(
            tmp_path / "claim_feed.parquet" / f"{batch_id}.parquet",
            "claim_feed",
            feed_rows,
        )
        upserted_df = upserts.stream_upsert_claims(spark, data_dir, output_dir)
    assert sorted(
        upserted_df.select("claim_id", "copay", "source_line_id").collect()
    ) == [
        ("known", None, 9),
        ("new", 5.0, 6),
        ("untouched", 5.0, None),
    ]
    assert [
        row.raw_line
        for row in upserts.quarantine_table(spark, output_dir).read().collect()
    ] == ["cut,off"]


def test_scores_claim_without_stored_profiles(spark, tmp_path):
    tables = make_edge_case_tables(seed=1)
    write_parquet_file(
        tmp_path / "claims.parquet" / "0.parquet", "claims", tables.pop("claims")
    )
    data_dir = write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "output")
    initial_scores = set(
        live_scores.stream_score_claims(spark, data_dir, output_dir).collect()
    )

    unmatched_claim = make_claim(
        "stranger",
        member_id="new",
        prescriber_id="new",
        pharmacy_id="new",
        ndc="new",
        refill_number=9,
    )
    write_parquet_file(
        tmp_path / "claims.parquet" / "1.parquet", "claims", [unmatched_claim]
    )
    (new_row,) = (
        set(live_scores.stream_score_claims(spark, data_dir, output_dir).collect())
        - initial_scores
    )
    assert (new_row.claim_id, new_row.rule_flags_count, new_row.rule_score) == (
        "stranger",
        1,
        0.1,
    ) and None not in new_row


def test_small_batch_prunes_fill_history_despite_999_day_supply(spark, tmp_path):
    history = [
        make_claim(f"C{n}", n // 10_000 * 91, member_id=f"M{n % 10_000:04}")
        for n in range(120_000)
    ]
    history += [make_claim("long", -5, member_id="M5000", ndc="rare", days_supply=999)]
    small_batch = [
        make_claim("late", 700, member_id="M5000", ndc="rare"),
        make_claim("soon", 1005, member_id="M7000"),
    ]

    def run_stream():
        return refills.stream_early_refills(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    write_parquet_file(tmp_path / "claims.parquet" / "0.parquet", "claims", history)
    run_stream()
    write_parquet_file(tmp_path / "claims.parquet" / "1.parquet", "claims", small_batch)
    assert count_rows_read(spark, run_stream) < len(history) / 4
    assert {row.claim_id: row.previous_claim_id for row in run_stream().collect()} == {
        "late": "long",
        "soon": "C117000",
    }
    assert_matches_reference_sql(run_stream(), "early_refills", str(tmp_path))


@pytest.mark.parametrize(
    "wanted, share", [([77_777], 1 / 20), (range(10_000, 100_000, 5000), 1 / 4)]
)
def test_small_batch_prunes_profile_scans(spark, tmp_path, wanted, share):
    key_col = col("id").cast("string")
    join_keys = dict.fromkeys(
        ("member_id", "prescriber_id", "pharmacy_id", "therapeutic_class"), key_col
    )
    profile_df = spark.range(100_000).withColumns(
        {**join_keys, "total_cost": lit(32.0)}
    )
    Profiles(*[profile_df] * 6).save(spark, str(tmp_path))
    claims = make_df(
        spark,
        "claims",
        [make_claim("C", **dict.fromkeys(join_keys, str(n))) for n in wanted],
    )
    matched_ids = []

    def look_up_profiles():
        with Profiles.load(spark, str(tmp_path)).serving() as filter_profiles:
            matched_ids.extend(
                row.id
                for table in vars(filter_profiles(claims)).values()
                if table
                for row in table.collect()
            )

    assert count_rows_read(spark, look_up_profiles) < 6 * 100_000 * share
    assert sorted(matched_ids) == sorted([*wanted] * 6)


def test_batch_of_3000_claims_reads_only_adjacent_fills(spark, tmp_path):
    history = [
        make_claim(f"C{n}", n // 3000 * 30, member_id=f"M{n % 3000}")
        for n in range(150_000)
    ]
    batch = [make_claim(f"N{n}", n % 1500, member_id=f"M{n}") for n in range(3000)]

    def run_stream():
        return refills.stream_early_refills(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    write_parquet_file(tmp_path / "claims.parquet" / "0.parquet", "claims", history)
    run_stream()
    write_parquet_file(tmp_path / "claims.parquet" / "1.parquet", "claims", batch)
    # The batch is read twice, then each fill and its two adjacent fills are read three times from a scratch table.
    assert count_rows_read(spark, run_stream) <= (2 + 3 * 3) * len(batch)
    assert refills.fill_table(spark, str(tmp_path / "output")).progress() is None
    assert_matches_reference_sql(run_stream(), "early_refills", str(tmp_path))


def test_large_batches_reuse_cached_profiles(spark, tmp_path):
    key_col = nullif(col("id").cast("string"), lit("7"))
    join_keys = dict.fromkeys(
        ("member_id", "prescriber_id", "pharmacy_id", "therapeutic_class"), key_col
    )
    profile_df = spark.range(30_000).withColumns({**join_keys, "total_cost": lit(32.0)})
    Profiles(*[profile_df] * 6).save(spark, str(tmp_path))
    batches = {
        remainder: profile_df.filter(col("id") % 30 == remainder).toArrow()
        for remainder in (0, 7)
    }
    matched_ids = {}

    def look_up_profiles(remainder):
        batch_profiles = filter_profiles(spark.createDataFrame(batches[remainder]))
        matched_ids[remainder] = [
            sorted(row.id for row in table.collect())
            for table in vars(batch_profiles).values()
            if table
        ]

    with Profiles.load(spark, str(tmp_path)).serving() as filter_profiles:
        look_up_profiles(0)
        # Spark counts each batch of a cached table as one row read.
        assert count_rows_read(spark, lambda: look_up_profiles(7)) < 100
    assert matched_ids == {
        remainder: [list(range(remainder, 30_000, 30))] * 6 for remainder in (0, 7)
    }


@pytest.mark.parametrize("second_folder", ["data", "moved"])
def test_monthly_refresh_matches_full_recompute_after_partial_file_is_replaced(
    spark, tmp_path, caplog, second_folder
):
    claims = [
        row
        for row in make_edge_case_tables(seed=1)["claims"]
        if row["service_date"].month <= 2
    ]
    for folder, rows in (("data", claims[: len(claims) // 2]), (second_folder, claims)):
        data_dir = write_tables(tmp_path / folder, {"claims": rows})
        summaries = refresh.refresh_profiles_incrementally(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_matches_reference_sql(
            summaries, "refresh_profiles_incrementally", data_dir
        )
    assert "starting over" in caplog.text
