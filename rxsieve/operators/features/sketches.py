"""Monthly provider summaries that can be merged into a profile for any range of months.

Distinct counts and medians are not additive, but their sketches are mergeable: HyperLogLog for members and partners,
KLL for cost. A summary takes at most about 40 kB regardless of claim count, and merging is order-independent.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    quarter,
    trunc,
    when,
    xxhash64,
    year,
)

from rxsieve.operators.features.approximate import SKETCH_BITS
from rxsieve.operators.features.totals import explode_provider_roles

ENTITY_KEYS = ["entity_kind", "entity_id"]
ENTITY_MONTH_KEYS = [*ENTITY_KEYS, "month"]
SUMMARY_SCHEMA = """
    entity_kind string, entity_id string, month date, total_claims long, members binary, partners binary, costs binary
"""

# The sketch is exact up to this many costs. Beyond that, rank error is about 0.15% and almost never reaches 1%.
COST_SKETCH_SIZE = 800


def build_monthly_summaries(claims: DataFrame) -> DataFrame:
    """Build one summary per provider and calendar month. Sketches are partially aggregated before the shuffle."""
    return (
        claims.select(
            explode_provider_roles(),
            trunc("service_date", "month").alias("month"),
            "member_id",
            "total_cost",
        )
        .groupBy(ENTITY_MONTH_KEYS)
        .agg(
            count("*").alias("total_claims"),
            # Hash the IDs because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("member_id"), SKETCH_BITS).alias("members"),
            hll_sketch_agg(xxhash64("partner_id"), SKETCH_BITS).alias("partners"),
            kll_sketch_agg_double("total_cost", COST_SKETCH_SIZE).alias("costs"),
        )
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str] = tuple(ENTITY_MONTH_KEYS)
) -> DataFrame:
    """Merge summaries by ``keys``. A member or partner that appears in several summaries is counted once."""
    return summaries.groupBy(*keys).agg(
        F.sum("total_claims").alias("total_claims"),
        hll_union_agg("members").alias("members"),
        hll_union_agg("partners").alias("partners"),
        kll_merge_agg_double("costs", COST_SKETCH_SIZE).alias("costs"),
    )


def _periods_containing(
    month: Column, periods: Mapping[str, Sequence[str]] | None
) -> Column:
    if periods is None:
        return array(format_string("%04d-Q%d", year(month), quarter(month)), lit("all"))
    date_ranges = {
        name: [date.fromisoformat(f"{bound}-01") for bound in bounds]
        for name, bounds in periods.items()
    }
    matching_periods = (
        when(month.between(*date_range), lit(name))
        for name, date_range in date_ranges.items()
    )
    return array_compact(array(*matching_periods).cast("array<string>"))


def build_period_profiles(
    summaries: DataFrame, periods: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Compute the exact claim count and estimated members, partners and median cost per provider and period.

    ``periods`` maps names to inclusive month ranges, such as ``("2025-01", "2025-06")``, which may overlap. It defaults
    to the calendar quarters and 'all'. Periods in which a provider has no claims are omitted.
    """
    period_summaries = summaries.withColumn(
        "period_key", explode(_periods_containing(col("month"), periods))
    )
    return merge_summaries(period_summaries, [*ENTITY_KEYS, "period_key"]).select(
        *ENTITY_KEYS,
        "period_key",
        "total_claims",
        hll_sketch_estimate("members").alias("approx_members"),
        hll_sketch_estimate("partners").alias("approx_partners"),
        kll_sketch_get_quantile_double("costs", lit(0.5)).alias("approx_median_cost"),
    )
