"""Refill-too-soon alerts that are revised when fills arrive out of order.

Claims are processed no matter how late they arrive, so there is no watermark. The fills adjacent to a new fill come
from keyed state. Only the few hot member-drug keys with too many fills for state are looked up in a stored table.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit, when

from rxsieve.functions.claims import service_day_number
from rxsieve.functions.numeric import any_of
from rxsieve.operators.common.joins import MAX_NAMED_KEYS, isin_null_safe, join_lookup
from rxsieve.operators.common.ranks import top_per_group
from rxsieve.operators.signals.refills import (
    EARLY_REFILL_COLUMNS,
    MEMBER_DRUG_KEYS,
    is_early_refill,
    with_previous_fill,
)
from rxsieve.sources.folders import materialize, unique_folder_path, scratch_scope
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.tables import stream_table
from rxsieve.streaming.batches import BYTES_PER_BATCH, add_once, drain
from rxsieve.streaming.fill_memory import CROWDED, NEW, with_fill_history
from rxsieve.streaming.shards import resolve_shard_count

PERIOD_DAYS = 32

FILLS_SCHEMA = """
    claim_id string, member_id string, ndc string, service_date date, days_supply int, supply_end long, batch_id long
"""

VERDICTS_SCHEMA = """
    claim_id string, member_id string, ndc string, previous_claim_id string, gap_days int,
    previous_days_supply int, days_early int, stands boolean, revision long
"""


def fill_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of fills for hot member-drug keys, clustered by supply end period and then by member."""
    cluster_columns = [floor(col("supply_end") / PERIOD_DAYS), "member_id", "claim_id"]
    return MergedTable(
        spark, f"{output_dir}/fills", FILLS_SCHEMA, cluster_by=cluster_columns
    )


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest revision of each claim's verdict."""
    return top_per_group(verdicts, ["claim_id"], [desc("revision")], 1, "rank").drop(
        "rank"
    )


def verdict_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of active and retracted alerts."""
    return MergedTable(
        spark, f"{output_dir}/alerts", VERDICTS_SCHEMA, ["claim_id"], latest_verdicts
    )


def read_active_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the currently active alerts."""
    return (
        verdict_table(spark, output_dir)
        .read()
        .filter("stands")
        .select(EARLY_REFILL_COLUMNS)
    )


def _member_supply_filter(first_days: list[Row]) -> Column:
    member_ids = {row.member_id for row in first_days}
    min_day = min(row.first_day for row in first_days)
    return isin_null_safe("member_id", member_ids) & (col("supply_end") >= min_day)


def _read_overlapping_fills(fills: DataFrame, reference_fills: DataFrame) -> DataFrame:
    """Read stored fills whose supply lasts until ``first_day``, their key's earliest day in ``reference_fills``.

    Recent periods are scanned in full, while older ones are filtered to the few member ids that need them. This keeps
    one very long supply or very late claim from triggering a scan of every member's history.
    """
    first_days = reference_fills.groupBy(MEMBER_DRUG_KEYS).agg(
        F.min(service_day_number()).alias("first_day")
    )
    earliest_keys = first_days.orderBy("first_day").limit(MAX_NAMED_KEYS).collect()
    age_buckets = groupby(
        earliest_keys,
        lambda row: (earliest_keys[-1].first_day - row.first_day).bit_length(),
    )
    scan_filter = any_of(_member_supply_filter(list(rows)) for _, rows in age_buckets)
    if len(earliest_keys) == MAX_NAMED_KEYS:
        scan_filter |= col("supply_end") >= earliest_keys[-1].first_day
    return join_lookup(
        fills.filter(scan_filter), first_days, MEMBER_DRUG_KEYS, "inner"
    ).filter("supply_end >= first_day")


def read_relevant_fills(fills: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Read the stored fills that can affect a batch's alerts.

    For each member-drug key, these are all fills starting from the earliest one whose supply extends into the batch.
    Older fills can neither trigger nor suppress an alert.
    """
    overlapping = materialize(_read_overlapping_fills(fills, batch_df))
    return (
        _read_overlapping_fills(fills, overlapping)
        .filter(service_day_number() >= col("first_day"))
        .drop("first_day")
    )


def compute_verdict_updates(fills: DataFrame, batch_id: int) -> DataFrame:
    """Return alerts for the batch's fills and revised verdicts for existing fills that now follow a new fill."""
    is_new = col("batch_id") == batch_id
    follows_new = col("previous_batch_id") == batch_id
    updates = with_previous_fill(fills, "batch_id").filter(
        when(is_new, is_early_refill()).otherwise(follows_new)
    )
    revision = lit(batch_id).cast("long")
    return updates.select(
        *EARLY_REFILL_COLUMNS,
        is_early_refill().alias("stands"),
        revision.alias("revision"),
    )


def stream_early_refills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    shards: int | None = None,
) -> DataFrame:
    """Ingest unprocessed claim files, create, update or retract alerts, and return the active ones.

    If the stream will grow far beyond its first run, set ``shards`` to one per 40,000 expected claims.
    """
    folder = output_dir or unique_folder_path(spark, "refill-alerts")
    fills = fill_table(spark, folder)
    verdicts = verdict_table(spark, folder)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("role") == NEW
        is_marker = col("role") == CROWDED
        derived_columns = {
            "supply_end": service_day_number() + greatest("days_supply", lit(0)),
            "batch_id": when(is_new, batch_id).otherwise(batch_id - 1).cast("long"),
        }
        with scratch_scope(spark):
            df = materialize(batch_df.withColumns(derived_columns))
            relevant_fills, hot_keys = df.filter(~is_marker), df.filter(
                is_marker
            ).select(MEMBER_DRUG_KEYS)
            if not hot_keys.isEmpty():
                hot_key_fills, other_fills = (
                    join_lookup(relevant_fills, hot_keys, MEMBER_DRUG_KEYS, how)
                    for how in ("semi", "anti")
                )
                add_once(fills, batch_id, hot_key_fills.drop("role"))
                stored_fills = read_relevant_fills(
                    fills.read(), hot_key_fills.filter(is_new)
                )
                relevant_fills = materialize(
                    other_fills.drop("role").unionByName(stored_fills)
                )
            add_once(
                verdicts, batch_id, compute_verdict_updates(relevant_fills, batch_id)
            )

    claims = stream_table(spark, data_dir, "claims", bytes_per_batch)
    drain(
        with_fill_history(claims, resolve_shard_count(spark, data_dir, folder, shards)),
        folder,
        update_alerts,
    )
    return read_active_alerts(spark, folder)
