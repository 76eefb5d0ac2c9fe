"""Detect refills that are early, too frequent, or overlap an earlier supply.

Fills are ordered by service date, then claim id. All measures are running aggregates in that order, which avoids
self-joins, and ``with_window_measures`` handles skew by spreading a member with very many fills across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    least,
    max_by,
    try_divide,
    try_subtract,
    when,
)

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.claims import (
    day_number_to_date,
    is_controlled,
    service_day_number,
)
from rxsieve.functions.numeric import indicator
from rxsieve.operators.common.ordered import (
    max_before,
    lag_row,
    row_index,
    with_window_measures,
    sum_before,
)
from rxsieve.operators.features.totals import MEMBER_CLASS_KEYS

MEMBER_DRUG_KEYS = ["member_id", "ndc"]
FILL_ORDER = ["service_date", "claim_id"]
_EVENT_ORDER = ["day", "is_fill", "claim_id"]
EARLY_REFILL_COLUMNS = [
    "claim_id",
    *MEMBER_DRUG_KEYS,
    "previous_claim_id",
    "gap_days",
    "previous_days_supply",
    "days_early",
]

# A refill is early if it occurs before this fraction of the previous supply is used.
MIN_USED_FRACTION = 0.75


def with_previous_fill(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``gap_days``, ``days_early``, and ``previous_<column>`` for the claim id, days supply and ``extra_columns``."""
    lag_columns = ["claim_id", "days_supply", *extra_columns]
    windowed = with_window_measures(
        claims,
        MEMBER_DRUG_KEYS,
        FILL_ORDER,
        {"_previous": lag_row("service_date", *lag_columns)},
    )
    previous = col("_previous")
    gap_days = datediff("service_date", previous["service_date"])
    columns = {f"previous_{name}": previous[name] for name in lag_columns}
    columns |= {
        "gap_days": gap_days,
        "days_early": try_subtract(previous["days_supply"], gap_days),
    }
    return windowed.withColumns(columns).drop(previous)


def is_early_refill(min_used_share: float = MIN_USED_FRACTION) -> Column:
    """Return whether too little of the previous supply was used, or null for a first fill. Requires ``with_previous_fill``."""
    return col("gap_days") < min_used_share * col("previous_days_supply")


def early_refills(
    claims: DataFrame, min_used_share: float = MIN_USED_FRACTION
) -> DataFrame:
    """Return early refills, each with the previous fill and its remaining days of supply."""
    return (
        with_previous_fill(claims)
        .filter(is_early_refill(min_used_share))
        .select(EARLY_REFILL_COLUMNS)
    )


def build_refill_profile(
    claims: DataFrame, min_used_share: float = MIN_USED_FRACTION
) -> DataFrame:
    """Summarize fills, gaps, refills per 30 days and early refills for each member and drug."""
    fill_count = count("*")
    first_date = F.min("service_date")
    last_date = F.max("service_date")
    # If several fills share the latest date, the last one has the smallest gap, which is 0.
    last_gap = max_by("gap_days", col("_recency"))
    return (
        with_previous_fill(claims)
        .withColumn(
            "_recency", service_day_number() * 2 + indicator(col("gap_days") == 0)
        )
        .groupBy(MEMBER_DRUG_KEYS)
        .agg(
            fill_count.alias("fill_count"),
            first_date.alias("first_fill_date"),
            last_date.alias("last_fill_date"),
            F.max("refill_number").alias("max_refill_number"),
            avg("gap_days").alias("avg_gap_days"),
            last_gap.alias("days_since_last_fill"),
            try_divide(30 * (fill_count - 1), datediff(last_date, first_date)).alias(
                "refills_per_30_days"
            ),
            count_if(is_early_refill(min_used_share)).alias("early_refill_count"),
        )
    )


def detect_refill_acceleration(claims: DataFrame, min_fills: int = 4) -> DataFrame:
    """Find members with shrinking gaps between fills of a controlled drug, using the least-squares slope over gap index."""
    measures = {"gap_no": row_index(), "previous": lag_row("service_date")}
    fills = with_window_measures(
        claims.filter(is_controlled()), MEMBER_DRUG_KEYS, FILL_ORDER, measures
    )
    gap_days = datediff("service_date", "previous.service_date")
    gap_count = count("*") - 1
    # The numerator is an integer, so a constant series has a slope of exactly 0.
    slope_numerator = 2 * F.sum(col("gap_no") * gap_days) - (gap_count + 1) * F.sum(
        gap_days
    )
    return (
        fills.groupBy(MEMBER_DRUG_KEYS)
        .agg(
            count("*").alias("fill_count"),
            F.max(when(col("gap_no") == 1, gap_days)).alias("first_gap_days"),
            max_by(gap_days, "gap_no").alias("last_gap_days"),
            try_divide(6.0 * slope_numerator, F.pow(gap_count, 3) - gap_count).alias(
                "gap_slope"
            ),
        )
        .filter((col("fill_count") >= min_fills) & (col("gap_slope") < 0))
    )


def _build_supply_events(claims: DataFrame, *columns: str) -> DataFrame:
    """Explode each claim into a 'fill' event and an 'end' event on the first day its supply no longer covers.

    ``_EVENT_ORDER`` sorts end events before fill events on the same day.
    """
    event_days = {
        "end": {"day": service_day_number() + col("days_supply")},
        "fill": {"day": service_day_number()},
    }
    events = claims.select(
        "claim_id", "days_supply", *columns, explode_variants("event", event_days)
    )
    return events.withColumn("is_fill", col("event") == "fill").drop("event")


def find_overlapping_fills(claims: DataFrame) -> DataFrame:
    """Find fills overlapping earlier supplies of the same therapeutic class, with the active fill count and overlap days."""
    supplies = claims.filter(
        col("therapeutic_class").isNotNull() & (col("days_supply") > 0)
    )
    supply_end = col("day") + col("days_supply")
    measures = {
        "active_fills": sum_before(when(col("is_fill"), 1).otherwise(-1)),
        "covered_until": max_before(when(col("is_fill"), supply_end)),
    }
    return (
        with_window_measures(
            _build_supply_events(supplies, *MEMBER_CLASS_KEYS),
            MEMBER_CLASS_KEYS,
            _EVENT_ORDER,
            measures,
        )
        .filter(col("is_fill") & (col("active_fills") > 0))
        .select(
            "claim_id",
            *MEMBER_CLASS_KEYS,
            day_number_to_date(col("day")).alias("service_date"),
            "active_fills",
            (least("covered_until", supply_end) - col("day"))
            .cast("int")
            .alias("overlap_days"),
        )
    )


def find_fills_within_supply(claims: DataFrame) -> DataFrame:
    """Find fills whose supply period contains later fills of the same drug, with their count and total quantity.

    Both are the running total at the end of the supply minus the running total up to and including the fill itself.
    """
    is_fill = col("is_fill")
    deltas = {
        "extra_fills": indicator(is_fill),
        "extra_quantity": indicator(is_fill) * col("quantity"),
    }
    events = _build_supply_events(claims, *MEMBER_DRUG_KEYS, "quantity")
    windowed = with_window_measures(
        events,
        MEMBER_DRUG_KEYS,
        _EVENT_ORDER,
        {name: sum_before(delta) for name, delta in deltas.items()},
    )
    sign = when(is_fill, -1).otherwise(1)
    return (
        windowed.filter(col("days_supply") > 0)
        .groupBy("claim_id", *MEMBER_DRUG_KEYS)
        .agg(
            day_number_to_date(F.min("day")).alias("service_date"),
            F.max("days_supply").alias("days_supply"),
            *(
                F.sum(sign * (col(name) + delta)).alias(name)
                for name, delta in deltas.items()
            ),
        )
        .filter(col("extra_fills") > 0)
    )
