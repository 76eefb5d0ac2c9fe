"""Seeded samples, splits and folds of exact size that depend only on claim ids and labels."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from rxsieve.functions.draws import DEFAULT_SEED, random_key, uniform
from rxsieve.functions.numeric import any_of, indicator
from rxsieve.operators.common.ranks import get_top_rows
from rxsieve.sources.schemas import LABEL

TEST_FRACTION = 0.2

# Number of leading bits used to bucket random keys into ranges. The keys are hashes, so the ranges fill evenly.
RANGE_BITS = 12


def sample_claim_ids(
    claims: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` distinct claim ids (all, if fewer), in random order given by a 1-based ``sample_no``."""
    draws = claims.select("claim_id", uniform(seed, "sample", "claim_id").alias("draw"))
    # Pre-filter to avoid sorting every row. Barring a ten-sigma event, the smallest draws fall below this bound.
    upper_bound = (size + 10 * math.sqrt(size) + 50) / max(claims.count(), 1)
    return get_top_rows(
        draws.filter(col("draw") < upper_bound), ["draw", "claim_id"], size, "sample_no"
    ).drop("draw")


def _find_boundary_claims(
    keyed_claims: DataFrame, boundaries: Sequence[float]
) -> list[tuple[Row, int]]:
    """Return the boundary claims for each label, each with the number of splits that start at it.

    Row counts per key range identify the range containing each boundary, so only those ranges are sorted.
    """
    bucketed = keyed_claims.filter(col(LABEL).isNotNull()).withColumn(
        "range", shiftright("draw", 64 - RANGE_BITS)
    )
    cut_points = Counter()
    for label, rows in groupby(
        sorted(bucketed.groupBy(LABEL, "range").count().collect()),
        lambda row: row[LABEL],
    ):
        _, ranges, sizes = zip(*rows, strict=True)
        offsets = [0, *accumulate(sizes)]
        for position in (
            math.floor(offsets[-1] * fraction + 0.5) for fraction in boundaries
        ):
            if 0 <= position < offsets[-1]:
                index = bisect_right(offsets, position) - 1
                cut_points[label, ranges[index], position - offsets[index]] += 1
    if not cut_points:
        return []

    def matches_cut_point(columns: Sequence[str]) -> Column:
        targets = (
            [
                lit(value).alias(name)
                for name, value in zip(columns, point, strict=False)
            ]
            for point in cut_points
        )
        return any_of(struct(*columns) == struct(*values) for values in targets)

    position = (
        row_number().over(
            Window.partitionBy(LABEL, "range").orderBy("draw", "claim_id")
        )
        - 1
    )
    ranked = bucketed.filter(matches_cut_point([LABEL, "range"])).withColumn(
        "place", position
    )
    boundary_rows = ranked.filter(
        matches_cut_point([LABEL, "range", "place"])
    ).collect()
    return [
        (row, cut_points[row[LABEL], row["range"], row["place"]])
        for row in boundary_rows
    ]


def _assign_stratified_split(
    claims: DataFrame, boundaries: Sequence[float], seed: int, salt: str
) -> Column:
    """Return a 0-based split index by ordering each label's claims randomly and splitting at the given fractions.

    Only the boundary claims are collected. The expression compares each claim against them, so it can be applied
    without a join to any DataFrame that has the claim id and label.
    """
    sort_key = random_key(seed, salt, "claim_id")
    keyed_claims = claims.select(LABEL, sort_key.alias("draw"), "claim_id")
    split_index = lit(0)
    for boundary, split_count in _find_boundary_claims(keyed_claims, boundaries):
        at_or_after = (sort_key > boundary["draw"]) | (
            (sort_key == boundary["draw"]) & (col("claim_id") >= boundary["claim_id"])
        )
        split_index += (
            indicator((col(LABEL) == boundary[LABEL]) & at_or_after) * split_count
        )
    return split_index


def with_split(
    claims: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for ``test_fraction`` of each label's claims and 'train' for the rest."""
    split_index = _assign_stratified_split(claims, [test_fraction], seed, "split")
    return claims.withColumn(
        "split_name", when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    claims: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based stratified ``fold``. Within each label, fold sizes differ by at most one claim."""
    boundaries = [fold / num_folds for fold in range(1, num_folds)]
    return claims.withColumn(
        "fold", _assign_stratified_split(claims, boundaries, seed, "fold") + 1
    )


def stratified_sample(
    claims: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` claims (plus or minus one) stratified by label, or return all if there are at most ``size``."""
    total = claims.count()
    return (
        claims
        if total <= size
        else claims.filter(
            _assign_stratified_split(claims, [size / total], seed, "subset") == 0
        )
    )


def is_training() -> Column:
    """Return whether the claim is in the training split. Requires ``with_split``."""
    return col("split_name") == "train"


def get_training_claims(claims: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the claims that ``with_split`` assigns to the training split."""
    return with_split(claims, seed=seed).filter(is_training())


def count_labels(claims: DataFrame) -> tuple[int, int]:
    """Return the counts of normal and anomalous claims."""
    return tuple(claims.agg(count_if(~col(LABEL)), count_if(LABEL)).first())


def compute_anomaly_weight(normal_count: int, anomaly_count: int) -> float:
    """Return the class weight that balances anomalous claims against normal ones."""
    return normal_count / max(1, anomaly_count)


def stratified_split(
    claims: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each claim's split and class weight, with weights computed from the training split."""
    split_df = with_split(claims.select("claim_id", LABEL), test_fraction, seed)
    weight = compute_anomaly_weight(*count_labels(split_df.filter(is_training())))
    return split_df.withColumn("class_weight", when(col(LABEL), weight).otherwise(1.0))
