"""Transformations shared across jobs shuffle no more data than necessary."""

from collections import Counter

import pytest

from rxsieve.functions.draws import random_key
from rxsieve.operators.models.sampling import with_folds
from rxsieve.sources.folders import materialize
from tests.comparing import measure_shuffle


@pytest.mark.parametrize("count, most_rows", [(3, 50), (200_000, 50_000)])
def test_folds_follow_random_key_order_without_global_sort(spark, count, most_rows):
    ids_df = spark.range(count, numPartitions=2)
    claims = materialize(
        ids_df.selectExpr("string(id) AS claim_id", "id % 9 = 0 AS is_anomaly")
    )
    assert measure_shuffle(spark, lambda: with_folds(claims, 5)).rows < most_rows

    fold_assignments = (
        with_folds(claims, 5)
        .orderBy("is_anomaly", random_key(42, "fold", "claim_id"))
        .toArrow()
    )
    class_sizes = sorted(Counter(fold_assignments["is_anomaly"].to_pylist()).items())
    class_boundaries = [
        (size, [int(size * fold / 5 + 0.5) for fold in range(1, 5)])
        for _, size in class_sizes
    ]
    expected = [
        1 + sum(rank >= boundary for boundary in boundaries)
        for size, boundaries in class_boundaries
        for rank in range(size)
    ]
    assert fold_assignments["fold"].to_pylist() == expected
