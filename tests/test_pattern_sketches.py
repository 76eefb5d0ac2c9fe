"""Tests for feature distributions by fraud pattern, using wide synthetic data."""

from rxsieve.operators.quality.distributions import compute_distributions_by_pattern


def test_aggregates_by_pattern_before_unpivoting_features(spark):
    features = [f"feature_{index}" for index in range(36)]
    exprs = (
        f"nullif(id + {index}, 40) AS {name}" for index, name in enumerate(features)
    )
    distributions = compute_distributions_by_pattern(
        spark.range(90).selectExpr("string(id % 9) AS anomaly_type", *exprs), features
    )
    rows = distributions.collect()
    assert (
        len(rows),
        sum(row.null_count for row in rows),
        {row.claim_count for row in rows},
    ) == (36 * 9, 36, {10})
    plan = distributions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.index("Aggregate")
