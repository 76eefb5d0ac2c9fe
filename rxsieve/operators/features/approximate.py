"""Sketch-based approximations of the features that are most expensive to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.common.ranks import approximate_quantile_boundaries
from rxsieve.operators.common.search import with_fractional_bucket_index
from rxsieve.operators.features.totals import explode_provider_roles
from rxsieve.sources.folders import materialize

# 2 ** 13 registers give a standard error of about 1.2%. Low-cardinality sketches stay small and nearly exact.
SKETCH_BITS = 13

# The rank error of the estimated median is at most 0.1% of the entity's claim count.
MEDIAN_ACCURACY = 1000

# This many quantile boundaries keep the percentile error below 0.005.
PERCENTILE_CUTS = 255


def approximate_profiles(claims: DataFrame) -> DataFrame:
    """Estimate distinct members, distinct partners and median cost per prescriber and pharmacy in one shuffle."""
    return (
        claims.select(explode_provider_roles(), "member_id", "total_cost")
        .groupBy("entity_kind", "entity_id")
        .agg(
            count("*").alias("total_claims"),
            # Hash the IDs because the sketch ignores empty strings.
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("member_id"), SKETCH_BITS)
            ).alias("approx_members"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("partner_id"), SKETCH_BITS)
            ).alias("approx_partners"),
            percentile_approx("total_cost", 0.5, MEDIAN_ACCURACY).alias(
                "approx_median_cost"
            ),
        )
    )


def approximate_cost_percentiles(claims: DataFrame) -> DataFrame:
    """Estimate each claim's cost percentile within its therapeutic class, using a quantile sketch to avoid a sort."""
    # Materialize so that Spark knows this table is small before it plans a shuffle of the claims for the join.
    class_boundaries = materialize(
        claims.filter(col("therapeutic_class").isNotNull())
        .groupBy("therapeutic_class")
        .agg(
            approximate_quantile_boundaries("total_cost", PERCENTILE_CUTS).alias("cuts")
        )
    )
    costs = claims.select("claim_id", "therapeutic_class", "total_cost")
    with_boundaries = join_lookup(costs, class_boundaries, "therapeutic_class")
    bucketed = with_fractional_bucket_index(
        with_boundaries, col("cuts"), "total_cost", PERCENTILE_CUTS, "place"
    )
    estimate = when(
        col("therapeutic_class").isNotNull(),
        (col("place") + 0.5) / (PERCENTILE_CUTS + 1),
    )
    return bucketed.select(*costs.columns, estimate.alias("estimated_percentile"))
