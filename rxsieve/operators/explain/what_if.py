"""What-if analysis: how the classifier's probability changes when input features are overridden."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, get, lit, struct, when

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.numeric import logistic
from rxsieve.functions.risk import probability_tier
from rxsieve.operators.evaluation.detectors import BOOSTED_THRESHOLD
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.inputs import select_model_inputs

_RATIOS = tuple(step / 2 for step in range(1, 11))

# The features that investigators vary, with the values to try.
SCENARIO_AXES = {
    "cost_vs_awp_ratio": _RATIOS,
    "quantity_vs_typical": _RATIOS,
    "doctor_shopping_signal": (0, 1),
    "pharmacy_shopping_signal": (0, 1),
    "rule_flags_count": tuple(range(11)),
    "opioid_mme_daily": (0.0, 100.0, 200.0),
    "is_controlled": (0, 1),
    "is_after_hours": (0, 1),
}

# The values of those features for a typical claim.
BASELINE_VALUES = {
    **dict.fromkeys(SCENARIO_AXES, 0.0),
    "cost_vs_awp_ratio": 1.0,
    "quantity_vs_typical": 1.0,
}


def build_scenario_grid(
    spark: SparkSession, axes: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build the Cartesian product of ``axes``. Decoding row IDs as mixed-radix numbers keeps any grid distributed."""
    columns, stride = [], 1
    for name, values in axes.items():
        value_index = floor(col("id") / stride) % len(values)
        columns.append(get(lit(list(values)), value_index.cast("int")).alias(name))
        stride *= len(values)
    return spark.range(math.prod(map(len, axes.values()))).select(columns)


def score_scenarios(scenarios: DataFrame, model: BoostedModel) -> DataFrame:
    """Add ``xgb_probability`` and its ``risk_tier`` to hypothetical claims. Missing features default to 0."""
    input_columns = scenarios.columns
    defaults = {
        name: lit(0.0) for name in model.scaling.features if name not in input_columns
    }
    inputs = select_model_inputs(
        scenarios.withColumns({"scenario": struct(input_columns), **defaults}),
        "scenario",
    )
    return model.with_scores(inputs).select(
        "scenario.*",
        "xgb_probability",
        probability_tier("xgb_probability").alias("risk_tier"),
    )


def score_feature_ablations(
    flagged: DataFrame,
    model: BoostedModel,
    baseline: Mapping[str, float] = BASELINE_VALUES,
) -> DataFrame:
    """Rescore each claim once per feature in ``baseline``, resetting only that feature to its baseline value."""
    feature_variants = explode_variants(
        "feature", {name: {"raw_value": col(name)} for name in baseline}
    )
    overrides = {
        name: when(col("feature") == name, value).otherwise(col(name))
        for name, value in baseline.items()
    }
    return (
        flagged.select("*", feature_variants)
        .withColumns(overrides)
        .withColumn("changed_probability", logistic(model.margin()))
        .select(
            "claim_id", "feature", "raw_value", "xgb_probability", "changed_probability"
        )
        .withColumn("still_flagged", col("changed_probability") >= BOOSTED_THRESHOLD)
    )
