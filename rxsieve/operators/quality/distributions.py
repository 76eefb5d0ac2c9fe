"""Feature distributions by fraud pattern, and monthly feature drift."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_format,
    expr,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    when,
)

from rxsieve.functions.arrays import double_array
from rxsieve.operators.common.joins import union_all
from rxsieve.operators.common.ranks import exact_quantile_boundaries
from rxsieve.sources.folders import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

NUM_BINS = 10

# Spark skips whole-stage codegen for aggregates with over 100 fields, and each variable needs one per bin edge.
VARIABLES_PER_SCAN = 8

# Tolerance for floating-point noise when testing whether a value is above a bin edge.
EDGE_TOLERANCE = 1e-9

# Lower bound on a bin's proportion, which avoids log(0) for empty bins.
MIN_SHARE = 1e-4


def _one_row_per_value(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the columns in ``names`` to one row per ``value``, with the column index in ``number``."""
    return rows.select(
        posexplode(array(*names).cast("array<double>")).alias("number", "value")
    )


def _feature_name(names: Sequence[str]) -> Column:
    return lit(list(names))[col("number")].alias("feature")


def compute_distributions_by_pattern(
    features: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute null counts, moments, range and approximate quantiles per feature and anomaly type in one pass.

    Features are unpivoted only after aggregation. Grouping by both feature and type would make Spark fall back
    from hash-based to sort-based aggregation of the sketches, sorting every value.
    """

    def build_stats(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            count("*").alias("claim_count"),
            (count("*") - count(value)).alias("null_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            percentile_approx(
                value, double_array(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )

    pattern = coalesce("anomaly_type", lit("none")).alias("anomaly_type")
    by_pattern = features.groupBy(pattern).agg(
        array(*map(build_stats, names)).alias("features")
    )
    stats_df = by_pattern.select(
        "anomaly_type", posexplode("features").alias("number", "figures")
    )
    # Sort the estimates because the sketch does not guarantee ascending order.
    quantiles = (
        sort_array("figures.estimates")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return stats_df.select(
        _feature_name(names), "anomaly_type", "figures.*", *quantiles
    ).drop("estimates")


def _population_stability_index() -> Column:
    def get_bin_proportion(period: str, index: int) -> Column:
        return greatest(
            col(f"{period}_bins")[index] / col(f"{period}_claims"), lit(MIN_SHARE)
        )

    proportions = (
        (get_bin_proportion("month", index), get_bin_proportion("baseline", index))
        for index in range(NUM_BINS)
    )
    return sum(
        (actual - expected) * log(actual / expected) for actual, expected in proportions
    )


def _build_monthly_histograms(
    rows: DataFrame, names: Sequence[str], bin_edges: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Return the total ``claims`` and per-bin counts (``bins``) for each variable ``number`` and ``month``.

    Variables are aggregated in wide format to avoid exploding each claim into one row per variable.
    """

    def build_histogram_sql(index: int) -> str:
        edges = bin_edges.get(index, [math.inf] * (NUM_BINS - 1))
        counts_above = (
            f"count_if(double({names[index]}) - double('{edge}') > {EDGE_TOLERANCE}d)"
            for edge in edges
        )
        counts = ", ".join(
            f"{above_lower} - {above_upper}"
            for above_lower, above_upper in pairwise(["count(*)", *counts_above, "0"])
        )
        return f"struct({index} AS number, count(*) AS claims, array({counts}) AS bins)"

    def aggregate_batch(start: int) -> DataFrame:
        batch_sql = ", ".join(
            map(
                build_histogram_sql,
                range(len(names))[start : start + VARIABLES_PER_SCAN],
            )
        )
        by_month = rows.groupBy("month").agg(
            expr(f"array({batch_sql})").alias("variables")
        )
        return by_month.select("month", inline("variables")).select(
            "number", "month", "claims", "bins"
        )

    return union_all(*map(aggregate_batch, range(0, len(names), VARIABLES_PER_SCAN)))


def compute_monthly_drift(
    rows: DataFrame, names: Sequence[str], baseline_end: date, max_psi: float
) -> DataFrame:
    """Compute the population stability index per variable and month from ``baseline_end`` on, against earlier data.

    The bins are the baseline's exact deciles. ``rows`` is read more than once, so it should be materialized.
    """
    month = when(
        col("service_date") >= baseline_end, trunc("service_date", "month")
    ).alias("month")
    rows_with_month = rows.withColumn("month", month)
    baseline_values = _one_row_per_value(rows_with_month.filter("month IS NULL"), names)
    bin_edges = dict(
        exact_quantile_boundaries(
            baseline_values, ["number"], "value", NUM_BINS
        ).collect()
    )
    histograms = materialize(
        _build_monthly_histograms(rows_with_month, names, bin_edges)
    )
    baseline_histograms = (
        histograms.filter("month IS NULL")
        .drop("month")
        .toDF("number", "baseline_claims", "baseline_bins")
    )
    monthly_histograms = histograms.filter("month IS NOT NULL").toDF(
        "number", "month", "month_claims", "month_bins"
    )
    return monthly_histograms.join(baseline_histograms, "number").select(
        _feature_name(names),
        date_format("month", "yyyy-MM").alias("year_month"),
        "baseline_claims",
        "month_claims",
        _population_stability_index().alias("psi"),
        (_population_stability_index() > max_psi).alias("drifted"),
    )
