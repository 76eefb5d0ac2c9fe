"""Claim-level price, quantity, dose and timing features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    month,
    pmod,
    struct,
    weekday,
    when,
    xxhash64,
)

from rxsieve.functions.claims import (
    SPECIALTY_CLASSES,
    is_after_hours,
    is_controlled,
    is_weekend,
    total_mme,
)
from rxsieve.functions.numeric import indicator, safe_divide, divide_if_positive
from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.common.ranks import compute_percentile_ranks

CLAIM_FEATURES = (
    "cost_vs_awp_ratio",
    "quantity_vs_typical",
    "days_supply_qty_mismatch",
    "is_controlled",
    "is_specialty",
    "is_weekend",
    "is_after_hours",
    "cost_percentile",
    "dispensing_fee_ratio",
    "opioid_mme_daily",
    "service_month",
    "service_dow",
    "high_refill",
    "plan_paid_ratio",
)

# Input columns of the claim-level features.
FILL_INPUT_COLUMNS = (
    "service_date",
    "submit_hour",
    "ndc",
    "therapeutic_class",
    "dea_schedule",
    "quantity",
    "days_supply",
    "refill_number",
    "ingredient_cost",
    "dispensing_fee",
    "plan_paid",
    "total_cost",
    "mme_factor",
)

CLASS_COST_KEYS = ["therapeutic_class", "total_cost"]
HIGH_REFILL_NUMBER = 6

# Arrays of this length amortize row overhead, so a (cost, rank) pair takes little more than its 16 bytes.
COSTS_PER_BUCKET = 32


def with_drug_reference(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add the drug's unit list price, typical quantity and typical days supply; null for an unknown drug."""
    return join_lookup(
        claims,
        drugs.select("ndc", "awp", "typical_quantity", "typical_days_supply"),
        "ndc",
    )


def awp_cost() -> Column:
    """Return the cost of the billed quantity at the average wholesale price. Requires ``with_drug_reference``."""
    return col("awp") * col("quantity")


def compute_class_cost_ranks(claims: DataFrame) -> DataFrame:
    """Compute the percentile rank of each billed cost within its therapeutic class."""
    classified = claims.filter(col("therapeutic_class").isNotNull())
    return compute_percentile_ranks(
        classified, ["therapeutic_class"], "total_cost", "cost_percentile"
    )


def with_broadcast_cost_ranks(claims: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``cost_percentile`` using broadcast joins to avoid shuffling the claims.

    ``ranks`` is the materialized output of ``compute_class_cost_ranks`` and must be small enough to broadcast.
    Each class's costs are hashed into small buckets. A null cost gets its own bucket with a null ID.
    """
    cost = col("total_cost")
    bucket_counts = broadcast(
        ranks.groupBy("therapeutic_class").agg(
            ceil(count("*") / COSTS_PER_BUCKET).alias("_lists")
        )
    )

    def with_bucket_id(df: DataFrame) -> DataFrame:
        bucket_id = when(cost.isNotNull(), pmod(xxhash64(cost), col("_lists")))
        return join_lookup(df, bucket_counts, "therapeutic_class").withColumn(
            "_list", bucket_id
        )

    keys = ["therapeutic_class", "_list"]
    entries = (
        with_bucket_id(ranks)
        .groupBy(keys)
        .agg(collect_list(struct(cost, "cost_percentile")).alias("entries"))
    )
    buckets = entries.select(
        *keys, "entries.total_cost", "entries.cost_percentile"
    ).toDF(*keys, "_costs", "_ranks")
    cost_index = coalesce(array_position("_costs", cost), lit(1)).cast("int") - 1
    joined = join_lookup(with_bucket_id(claims), broadcast(buckets), keys)
    return joined.select(
        *claims.columns, get("_ranks", cost_index).alias("cost_percentile")
    )


def calendar_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the service date."""
    return {
        "service_month": month("service_date"),
        "service_dow": weekday("service_date"),
        "is_weekend": indicator(is_weekend()),
    }


def with_fill_features(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add the features that do not depend on other claims. Ratios to an unusable drug reference value default to 1."""
    quantity_ratio = safe_divide("quantity", "typical_quantity", 1.0)
    supply_ratio = safe_divide("days_supply", "typical_days_supply", 1.0)
    features = {
        "cost_vs_awp_ratio": divide_if_positive("ingredient_cost", awp_cost(), 1.0),
        "quantity_vs_typical": divide_if_positive("quantity", "typical_quantity", 1.0),
        "days_supply_qty_mismatch": F.abs(quantity_ratio - supply_ratio),
        "is_controlled": indicator(is_controlled()),
        "is_specialty": indicator(col("therapeutic_class").isin(*SPECIALTY_CLASSES)),
        "is_after_hours": indicator(is_after_hours()),
        "dispensing_fee_ratio": divide_if_positive("dispensing_fee", "total_cost", 0.0),
        "opioid_mme_daily": divide_if_positive(total_mme(), "days_supply", 0.0),
        **calendar_features(),
        "high_refill": indicator(col("refill_number") >= HIGH_REFILL_NUMBER),
        "plan_paid_ratio": divide_if_positive("plan_paid", "total_cost", 0.0),
    }
    return (
        with_drug_reference(claims, drugs)
        .withColumns(features)
        .drop("awp", "typical_quantity", "typical_days_supply")
    )


def with_claim_features(
    claims: DataFrame, drugs: DataFrame, cost_ranks: DataFrame | None = None
) -> DataFrame:
    """Add all ``CLAIM_FEATURES``. Costs are ranked within ``claims`` unless precomputed ``cost_ranks`` are given."""
    ranks = compute_class_cost_ranks(claims) if cost_ranks is None else cost_ranks
    ranked = join_lookup(claims, ranks, CLASS_COST_KEYS)
    return with_fill_features(ranked, drugs).select(*claims.columns, *CLAIM_FEATURES)
