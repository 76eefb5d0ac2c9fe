"""Grid search over ensemble weights and thresholds, reporting flagged counts and classification metrics."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, posexplode, struct

from rxsieve.operators.evaluation.metrics import f1_score, precision_score, recall_score
from rxsieve.operators.models.ensemble import blend
from rxsieve.sources.schemas import LABEL
from rxsieve.sources.tables import create_literal_df

WEIGHT_COLUMNS = ["forest_pct", "boosted_pct", "rules_pct"]

# Weights as integer percentages: every combination in steps of 20 that sums to 100, plus the default weights.
WEIGHT_GRID = (
    *(
        weight_set
        for weight_set in product(range(0, 101, 20), repeat=3)
        if sum(weight_set) == 100
    ),
    (25, 55, 20),
)
THRESHOLDS = (30, 40, 50, 60, 70)


def sweep_weights(
    scored: DataFrame,
    weights: Sequence[Sequence[int]] = WEIGHT_GRID,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Compute flagged count, precision, recall and F1 for every weight combination and threshold in a single pass."""
    ensemble_scores = array(
        [blend(*(percent / 100 for percent in weight_set)) for weight_set in weights]
    )
    flag_conditions = {percent: col("score") >= percent / 100 for percent in thresholds}
    counts = (
        scored.select(LABEL, posexplode(ensemble_scores).alias("mix", "score"))
        .groupBy("mix")
        .agg(
            count_if(LABEL).alias("anomalous"),
            *(
                count_if(is_flagged).alias(f"flagged_{percent}")
                for percent, is_flagged in flag_conditions.items()
            ),
            *(
                count_if(is_flagged & col(LABEL)).alias(f"hits_{percent}")
                for percent, is_flagged in flag_conditions.items()
            ),
        )
    )
    weights_df = create_literal_df(
        scored.sparkSession,
        [(index, *weight_set) for index, weight_set in enumerate(weights)],
        "mix int, forest_pct int, boosted_pct int, rules_pct int",
    )
    threshold_structs = [
        struct(
            lit(percent).alias("threshold_pct"),
            col(f"flagged_{percent}").alias("flagged"),
            col(f"hits_{percent}").alias("true_positives"),
        )
        for percent in flag_conditions
    ]
    true_positives = col("true_positives")
    return (
        weights_df.join(counts, "mix", "left")
        .fillna(0)
        .select(*WEIGHT_COLUMNS, inline(array(threshold_structs)), "anomalous")
        .withColumns(
            {
                "false_positives": col("flagged") - true_positives,
                "false_negatives": col("anomalous") - true_positives,
            }
        )
        .withColumns(
            {
                "precision_score": precision_score(),
                "recall_score": recall_score(),
                "f1_score": f1_score(),
            }
        )
        .drop("anomalous", "false_positives", "false_negatives")
    )
