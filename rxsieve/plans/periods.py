"""Build provider profiles for any range of months from compact summaries, updated incrementally with each delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.features import sketches
from rxsieve.operators.features.totals import PAIR_MEMBER_KEYS
from rxsieve.sources.deliveries import DELIVERIES, in_deliveries
from rxsieve.sources.folders import unique_folder_path, scratch_scope
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.tables import read_table


def open_summary_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Open the table of monthly provider summaries. Its progress metadata lists the deliveries already merged."""
    table_path = f"{output_dir}/summaries"
    return MergedTable(
        spark,
        table_path,
        sketches.SUMMARY_SCHEMA,
        sketches.ENTITY_MONTH_KEYS,
        sketches.merge_summaries,
    )


def merge_delivery(
    summaries: MergedTable, delivery_name: str, claims: DataFrame
) -> None:
    """Merge a delivery into the summaries, skipping it if ``delivery_name`` has already been merged.

    The claims may fall in any month. Previously merged claims are not reread.
    """
    merged_names = summaries.progress() or []
    if delivery_name not in merged_names:
        summaries.add(
            sketches.build_monthly_summaries(claims),
            [*merged_names, delivery_name],
            is_merged=True,
        )


def mergeable_period_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    summaries_dir: str | None = None,
    periods: Mapping[str, Sequence[str]] | None = None,
    deliveries: int = DELIVERIES,
    delivery_name: str = "history",
) -> DataFrame:
    """Estimate distinct members, partners and median cost per provider and quarter from merged monthly sketches.

    Claims in ``data_dir`` are split into ``deliveries`` batches and merged into ``output_dir`` under ``delivery_name``;
    use a new name for each later load. If ``summaries_dir`` is set, its summaries are used and no claims are read.
    """
    summaries = open_summary_table(
        spark,
        summaries_dir or output_dir or unique_folder_path(spark, "period-profiles"),
    )
    merged_names = summaries.progress() or []
    batch_names = [
        f"{delivery_name}/{n + 1} of {deliveries}" for n in range(deliveries)
    ]
    if summaries_dir is None and not set(batch_names) <= set(merged_names):
        if any(
            name.rpartition("/")[0] == delivery_name and name not in batch_names
            for name in merged_names
        ):
            raise ValueError(
                f"{delivery_name} was cut into another number of deliveries before"
            )
        claims = read_table(spark, data_dir, "claims").select(
            "claim_id", *PAIR_MEMBER_KEYS, "service_date", "total_cost"
        )
        with scratch_scope(spark):
            for name, batch in zip(
                batch_names, in_deliveries(claims, deliveries), strict=True
            ):
                merge_delivery(summaries, name, batch)
    return sketches.build_period_profiles(summaries.read(), periods)
