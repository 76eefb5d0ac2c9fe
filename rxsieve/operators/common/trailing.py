"""Exact trailing-window aggregates for each service date.

Claims are pre-aggregated by day before any window is applied, so a window partition holds one or two rows
per calendar day, regardless of how many claims its key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnull,
    lead,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rxsieve.functions.claims import day_number_to_date, service_day_number
from rxsieve.functions.numeric import money_sum
from rxsieve.session import get_shuffle_partitions

WINDOW_DAYS = 90

# Number of daily maxima computed together, as the columns of a single aggregation.
DAYS_PER_ROW = 32

# Keys above MAX_CLAIMS_PER_KEY are skewed and spread across tasks. CLAIMS_PER_TASK is the approximate cap per task.
MAX_CLAIMS_PER_KEY = 200_000
CLAIMS_PER_TASK = 500_000


def apply_partitioned_by_key(
    claims: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition claims by ``key`` and apply ``transform``, which must process each key independently.

    Every grouping and window in this module includes the key, so none needs another shuffle after repartitioning.
    The few skewed keys that are too large for one task are processed separately, without repartitioning.
    """
    skewed_key = when(col("count") > MAX_CLAIMS_PER_KEY, struct(key))
    total_claims, skewed_rows = (
        claims.groupBy(key)
        .count()
        .agg(F.sum("count"), collect_list(skewed_key))
        .first()
    )
    num_partitions = max(
        get_shuffle_partitions(claims.sparkSession),
        (total_claims or 0) // CLAIMS_PER_TASK,
    )
    if not skewed_rows:
        return transform(claims.repartition(num_partitions, key))
    skewed_values = {value for (value,) in skewed_rows}
    is_skewed = coalesce(col(key).isin(sorted(skewed_values - {None})), lit(False))
    if None in skewed_values:
        is_skewed |= isnull(key)
    return transform(
        claims.filter(~is_skewed).repartition(num_partitions, key)
    ).unionByName(transform(claims.filter(is_skewed)))


def explode_deltas(start: Column, stop: Column, amount: Column) -> Column:
    """Generate two (``day``, ``change``) rows: ``+amount`` on ``start`` and ``-amount`` on ``stop``."""
    return inline(
        array(
            struct(start.alias("day"), amount.alias("change")),
            struct(stop.alias("day"), (-amount).alias("change")),
        )
    )


def with_running_level(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``level``, the running sum of ``change`` through each row's day, and ``until``, the next row's day."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    return events.withColumns(
        {
            "level": F.sum("change").over(day_window),
            "until": lead("day").over(day_window),
        }
    )


def _build_window_deltas(
    claims: DataFrame,
    keys: Sequence[str],
    values: Sequence[Column | str],
    days: int,
    lag: int,
) -> DataFrame:
    """Emit +1 when a value enters the window and -1 when it leaves; ``kind`` is its index in ``values``.

    Occurrences within one bucket of ``days`` days leave no gap, so only each bucket's first and last are needed.
    """
    occurrences = (
        claims.select(
            *keys,
            service_day_number().alias("day"),
            posexplode(array(*values)).alias("kind", "value"),
        )
        .filter(col("value").isNotNull())
        .groupBy(*keys, "kind", "value", floor(col("day") / days))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    next_first_day = lead("first_day").over(
        Window.partitionBy(*keys, "kind", "value").orderBy("first_day")
    )
    intervals = occurrences.withColumn(
        "stop", least(col("last_day") + days, next_first_day)
    )
    return intervals.select(
        *keys, "kind", explode_deltas(col("first_day") + lag, col("stop") + lag, lit(1))
    )


def compute_trailing_totals(
    claims: DataFrame,
    keys: Sequence[str],
    days: int,
    *,
    distinct: Mapping[str, Column | str],
    counts: Mapping[str, Column] | None = None,
    amounts: Sequence[str] = (),
    lag: int = 0,
) -> DataFrame:
    """Aggregate claims over a window of ``days`` days ending ``lag`` days before each service date.

    Returns one row per ``keys`` and ``service_date`` with a claim, containing ``claim_count``, the distinct non-null
    count of each ``distinct`` expression, the claim count for each condition in ``counts``, and the sum of each money
    column in ``amounts``. Distinct counts use a running sum of window entries and exits to avoid collecting sets.
    """
    conditions = {"claim_count": lit(True), **(counts or {})}
    facts = claims.select(
        *keys,
        service_day_number().alias("day"),
        *amounts,
        *(condition.alias(f"_{name}") for name, condition in conditions.items()),
    )
    window_deltas = _build_window_deltas(
        claims, keys, list(distinct.values()), days, lag
    )
    daily_totals = (
        facts.unionByName(window_deltas, allowMissingColumns=True)
        .groupBy(*keys, "day")
        .agg(
            *(money_sum(name).alias(f"_{name}") for name in amounts),
            *(count_if(f"_{name}").alias(f"_{name}") for name in conditions),
            *(
                F.sum(when(col("kind") == kind, col("change")).otherwise(0)).alias(
                    f"_{name}"
                )
                for kind, name in enumerate(distinct)
            ),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("day")
    trailing_window = cumulative_window.rangeBetween(1 - days - lag, -lag)
    trailing_totals = daily_totals.select(
        *keys,
        day_number_to_date(col("day")).alias("service_date"),
        "_claim_count",
        *(money_sum(f"_{name}", trailing_window).alias(name) for name in amounts),
        *(
            zeroifnull(F.sum(f"_{name}").over(trailing_window)).alias(name)
            for name in conditions
        ),
        *(F.sum(f"_{name}").over(cumulative_window).alias(name) for name in distinct),
    )
    return trailing_totals.filter(col("_claim_count") > 0).drop("_claim_count")


def with_trailing_top_count(
    trailing_totals: DataFrame, claims: DataFrame, key: str, partner_col: str, days: int
) -> DataFrame:
    """Add ``top_count``, the claim count of the most frequent ``partner_col`` value in each window.

    ``trailing_totals`` is the output of ``compute_trailing_totals``. A partner's count only changes when one of
    its claims enters or leaves the window. Only intervals with a count above 1 are needed, since every non-empty
    window has a top count of at least 1.
    """
    daily_counts = claims.groupBy(
        key, partner_col, service_day_number().alias("filled")
    ).count()
    events = daily_counts.select(
        key,
        partner_col,
        explode_deltas(col("filled"), col("filled") + days, col("count")),
    )
    intervals = with_running_level(events, [key, partner_col]).filter(
        (col("level") > 1) & (col("until") > col("day"))
    )

    def get_block_start(day: Column) -> Column:
        return day - pmod(day, lit(DAYS_PER_ROW))

    block_starts = sequence(
        get_block_start(col("day")), col("until") - 1, lit(DAYS_PER_ROW)
    )
    block_days = (col("block") + offset for offset in range(DAYS_PER_ROW))
    daily_maxima = [
        F.max(when((col("day") <= day) & (day < col("until")), col("level")))
        for day in block_days
    ]
    by_block = intervals.withColumn("block", explode(block_starts)).groupBy(
        key, "block"
    )
    # Collapse to one row per key, bounded in size by the date range, so the join reuses the totals' partitioning.
    block_map = map_from_entries(collect_list(struct("block", "maxima"))).alias(
        "calendar"
    )
    maxima_by_key = (
        by_block.agg(array(daily_maxima).alias("maxima")).groupBy(key).agg(block_map)
    )
    service_block = get_block_start(service_day_number())
    top_count = get(
        try_element_at("calendar", service_block),
        (service_day_number() - service_block).cast("int"),
    )
    joined = trailing_totals.join(maxima_by_key, key, "left")
    return joined.select(
        *trailing_totals.columns, coalesce(top_count, lit(1)).alias("top_count")
    )
