"""Incremental refresh of prescriber and pharmacy summaries in monthly batches.

A delivery is the set of new claim files discovered by a run, and a batch is one month of a delivery.
Late-arriving claims therefore create an additional batch for their month.
"""

import logging
import uuid
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit, trunc

from rxsieve.functions.numeric import any_of
from rxsieve.operators.features.incremental import summarise_entities
from rxsieve.operators.features.totals import (
    PAIR_MEMBER_KEYS,
    to_claim_totals,
    roll_up,
    aggregate_totals,
)
from rxsieve.sources.folders import (
    list_names,
    unique_folder_path,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.schemas import CLAIMS
from rxsieve.sources.tables import create_literal_df, read_table, list_table_files
from rxsieve.sources.versions import new_version

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A file manifest's name and its merged and pending months, each identified by its start date."""

    name: str
    merged: list[str]
    pending: list[str]


def open_link_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of totals per prescriber, pharmacy and member."""
    schema = aggregate_totals(
        create_literal_df(spark, [], CLAIMS), PAIR_MEMBER_KEYS
    ).schema
    return MergedTable(
        spark,
        f"{output_dir}/links",
        schema,
        PAIR_MEMBER_KEYS,
        partial(roll_up, keys=PAIR_MEMBER_KEYS),
    )


def list_deliveries(links: MergedTable) -> list[Delivery]:
    """Return the deliveries recorded in the link table, oldest first. Only the last can have pending months."""
    return [Delivery(**entry) for entry in links.progress() or []]


def _read_delivery_manifests(
    spark: SparkSession, folder: str, *deliveries: Delivery
) -> DataFrame:
    return spark.read.schema("path string, stamp string").parquet(
        *(f"{folder}/files/{delivery.name}" for delivery in deliveries)
    )


def _build_monthly_totals(
    claims: DataFrame, merged_months: Collection[str]
) -> dict[str, DataFrame]:
    """Return the claim totals for each unmerged month, keyed by the month's start date.

    Totals are partitioned in one pass. Merged months are pushed down as date ranges, which Parquet can skip.
    """
    spark = claims.sparkSession
    staging_path = f"{create_scratch_folder(claims.sparkSession)}/months"
    month_starts = (lit(month).cast("date") for month in merged_months)
    is_merged = any_of(
        col("service_date").between(start, last_day(start)) for start in month_starts
    )
    claim_totals = to_claim_totals(claims.filter(~is_merged)).withColumn(
        "month", trunc("last_service_date", "month")
    )
    totals = roll_up(claim_totals, ["month", *PAIR_MEMBER_KEYS])
    totals.write.partitionBy("month").parquet(staging_path)
    reader = spark.read.schema(totals.drop("month").schema)
    partitions = sorted(
        name for name in list_names(spark, staging_path) if name.startswith("month=")
    )
    return {
        partition.removeprefix("month="): reader.parquet(f"{staging_path}/{partition}")
        for partition in partitions
    }


def _merge_pending_months(
    links: MergedTable,
    data_dir: str,
    folder: str,
    prior_deliveries: list[Delivery],
    delivery: Delivery,
) -> None:
    """Merge each pending month of ``delivery``, committing its totals and progress in one atomic step."""
    with scratch_scope(links.spark):
        paths = [
            path
            for path, _ in _read_delivery_manifests(
                links.spark, folder, delivery
            ).toLocalIterator()
        ]
        claims = read_table(links.spark, data_dir, "claims", files=paths)
        monthly_totals = _build_monthly_totals(claims, delivery.merged)
        months = list(monthly_totals)
        for merged_count, month in enumerate(months, 1):
            updated = Delivery(
                delivery.name,
                [*delivery.merged, *months[:merged_count]],
                months[merged_count:],
            )
            links.add(
                monthly_totals[month],
                progress=[entry._asdict() for entry in (*prior_deliveries, updated)],
                is_merged=True,
            )


def refresh_profiles_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new claim files into ``output_dir``, then write and return the ``summaries`` over all claims.

    The result always matches a full recompute. Claims cannot be retracted from the totals, so a modified or
    deleted file that was already merged triggers a full rebuild.
    """
    folder = output_dir or unique_folder_path(spark, "profile-summaries")
    links = open_link_table(spark, folder)
    source_files = list_table_files(spark, data_dir, "claims")
    deliveries = list_deliveries(links)
    if (
        changed_file := _read_delivery_manifests(spark, folder, *deliveries)
        .subtract(source_files)
        .first()
    ):
        log.warning(
            "starting over: merged files have changed or gone, such as %s",
            changed_file.path,
        )
        links.start_over()
    elif deliveries and deliveries[-1].pending:
        _merge_pending_months(links, data_dir, folder, deliveries[:-1], deliveries[-1])
    new_files = source_files.subtract(
        _read_delivery_manifests(spark, folder, *list_deliveries(links))
    )
    if not new_files.isEmpty():
        new_delivery = Delivery(uuid.uuid4().hex, [], [])
        new_files.write.parquet(f"{folder}/files/{new_delivery.name}")
        _merge_pending_months(
            links, data_dir, folder, list_deliveries(links), new_delivery
        )

    with new_version(spark, folder) as output:
        output.notes["batches"] = [
            delivery.merged for delivery in list_deliveries(links)
        ]
        return write_and_reload(
            summarise_entities(links.read()), output.path("summaries")
        )
