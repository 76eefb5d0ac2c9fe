"""Daily and sliding four-week claim volumes per pharmacy, for monitoring billing spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, inline, lit, struct, weekday

from rxsieve.functions.claims import is_after_hours, is_controlled
from rxsieve.functions.numeric import indicator, money_sum
from rxsieve.sources.folders import unique_folder_path
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.tables import stream_table
from rxsieve.streaming.batches import BYTES_PER_BATCH, add_once, drain

WINDOW_KEYS = ["pharmacy_id", "window_days", "window_start"]
COUNT_COLUMNS = ("claim_count", "controlled_claims", "after_hours_claims")
WEEKS_PER_WINDOW = 4

VOLUME_SCHEMA = """
    pharmacy_id string, window_days int, window_start date,
    claim_count long, controlled_claims long, after_hours_claims long, total_cost double
"""


def compute_window_increments(claims: DataFrame) -> DataFrame:
    """Explode each claim into increments for its daily and sliding windows. Sliding windows start on Mondays."""
    day = col("service_date")
    week_start = date_sub(day, weekday(day))
    starts = [
        (1, day),
        *(
            (7 * WEEKS_PER_WINDOW, date_sub(week_start, 7 * week))
            for week in range(WEEKS_PER_WINDOW)
        ),
    ]
    windows = [
        struct(lit(days).alias("window_days"), start.alias("window_start"))
        for days, start in starts
    ]
    return claims.select(
        "pharmacy_id",
        inline(array(windows)),
        lit(1).alias("claim_count"),
        indicator(is_controlled()).alias("controlled_claims"),
        indicator(is_after_hours()).alias("after_hours_claims"),
        "total_cost",
    )


def window_totals(shares: DataFrame) -> DataFrame:
    """Aggregate increments into one row per pharmacy and window."""
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return shares.groupBy(WINDOW_KEYS).agg(
        *sums, money_sum("total_cost").alias("total_cost")
    )


def volume_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of current totals for all windows, including open ones."""
    return MergedTable(
        spark, f"{output_dir}/volumes", VOLUME_SCHEMA, WINDOW_KEYS, window_totals
    )


def stream_pharmacy_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Aggregate unprocessed claim files into windows by service date and return the stored totals."""
    folder = output_dir or unique_folder_path(spark, "pharmacy-volume")
    volumes = volume_table(spark, folder)
    claims = stream_table(spark, data_dir, "claims", bytes_per_batch)
    projected = claims.select(
        "pharmacy_id", "service_date", "dea_schedule", "submit_hour", "total_cost"
    )
    drain(
        projected,
        folder,
        lambda batch_df, batch_id: add_once(
            volumes, batch_id, compute_window_increments(batch_df)
        ),
    )
    return volumes.read()
