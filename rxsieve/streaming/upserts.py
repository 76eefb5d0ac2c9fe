"""Streaming upserts of new, corrected and resent feed lines into the claims table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from rxsieve.operators.investigate.changes import latest_versions
from rxsieve.sources import feed
from rxsieve.sources.folders import unique_folder_path
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.schemas import CLAIM_FEED, CLAIMS, LONG, TEXT
from rxsieve.sources.tables import read_table, stream_table
from rxsieve.streaming.batches import BYTES_PER_BATCH, add_once, cached, drain

INITIAL_LOAD_ID = -1


def claims_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of current claims, each with the ``source_line_id`` that last updated it."""
    schema = StructType([*CLAIMS, StructField("source_line_id", LONG)])
    return MergedTable(
        spark, f"{output_dir}/claims", schema, ["claim_id"], latest_versions
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of malformed lines and headers with unexpected columns, each with its ``outcome``."""
    return MergedTable(
        spark,
        f"{output_dir}/quarantine",
        StructType([*CLAIM_FEED, StructField("outcome", TEXT)]),
    )


def stream_upsert_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert unprocessed feed files and return the stored table. The first run seeds it from ``claims``."""
    folder = output_dir or unique_folder_path(spark, "current-claims")
    claims = claims_table(spark, folder)
    quarantine = quarantine_table(spark, folder)
    if claims.progress() is None:
        initial_claims = read_table(spark, data_dir, "claims").withColumn(
            "source_line_id", lit(None).cast("long")
        )
        claims.add(initial_claims, progress=INITIAL_LOAD_ID, is_merged=True)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.parse_feed(batch_df)) as parsed:
            add_once(
                quarantine,
                batch_id,
                feed.get_quarantined_lines(parsed).unionByName(
                    feed.find_unexpected_headers(parsed)
                ),
            )
            add_once(claims, batch_id, feed.get_accepted_claims(parsed))

    drain(
        stream_table(spark, data_dir, "claim_feed", bytes_per_batch),
        folder,
        upsert_batch,
    )
    return claims.read()
