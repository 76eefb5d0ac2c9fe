"""Partial dependence (Friedman, 2001): the classifier's mean risk over real claims as one feature varies over a grid.

Claims are not duplicated or rescored per grid value. With the other features fixed, a claim's margin is a step
function of the varied feature. One traversal per tree finds the steps: at a split on that feature it follows both
branches, each with its subrange of the grid. Each task returns one row of partial sums per step, regardless of its
claim count. The same steps give per-claim counterfactuals: the values at which the prediction flips.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxsieve.functions.numeric import logistic
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.trees import Node
from rxsieve.sources.tables import create_literal_df


def _range_by_tenths(min_value: float, max_value: float) -> list[float]:
    return [
        tenth / 10 for tenth in range(round(10 * min_value), round(10 * max_value) + 1)
    ]


# Grid of selectable values for each feature that investigators can vary.
CURVE_AXES = {
    "cost_vs_awp_ratio": _range_by_tenths(0.5, 5),
    "quantity_vs_typical": _range_by_tenths(0.5, 5),
    "opioid_mme_daily": _range_by_tenths(0, 200),
    "doctor_shopping_signal": range(6),
    "pharmacy_shopping_signal": range(6),
    "rule_flags_count": range(11),
    "is_controlled": range(2),
    "is_after_hours": range(2),
}

# Maximum number of margins a task holds in memory at once.
MAX_MARGINS_PER_BATCH = 2_000_000

# Steps are summed in a different order than the trees, so floating-point error can make a zero margin slightly negative.
ROUNDING_TOLERANCE = 1e-12


class _Curve:
    """One feature's grid values, binned into ``steps`` by the trees' split thresholds."""

    def __init__(
        self, model: BoostedModel, feature: str, values: Iterable[float]
    ) -> None:
        self.feature = feature
        self.values = sorted(set(map(float, values)))
        self._trees = model.trees
        scaled = model.scaling.standardise_one(feature, np.array(self.values))
        thresholds = sorted(
            node.threshold
            for node in model.trees.nodes.values()
            if node.feature == feature
        )
        _, first_indices, self.step_of = np.unique(
            np.searchsorted(thresholds, scaled), return_index=True, return_inverse=True
        )
        self.steps = scaled[first_indices]
        self._leads_to_test: set[int] = set()
        for node in sorted(
            model.trees.nodes.values(), key=lambda node: -node.node_depth
        ):
            if (
                node.feature == feature
                or {node.left_id, node.right_id} & self._leads_to_test
            ):
                self._leads_to_test.add(node.node_id)

    def margins(self, inputs: Mapping[str, np.ndarray], row_count: int) -> np.ndarray:
        """Return each claim's margin at each step, as a matrix of shape (steps, claims)."""
        deltas = np.zeros((len(self.steps) + 1, row_count))

        def traverse(node: Node, on_path: np.ndarray, start: int, end: int) -> None:
            if start >= end:
                return
            if node.node_id not in self._leads_to_test:
                leaf_values = on_path * self._trees.leaf_values(node, inputs)
                deltas[start] += leaf_values
                deltas[end] -= leaf_values
                return
            left, right = self._trees.children(node)
            if node.feature == self.feature:
                split = int(np.searchsorted(self.steps, node.threshold, "right"))
                traverse(left, on_path, start, min(split, end))
                traverse(right, on_path, max(split, start), end)
            else:
                goes_left = inputs[node.feature] <= node.threshold
                traverse(left, on_path & goes_left, start, end)
                traverse(right, on_path & ~goes_left, start, end)

        for root in self._trees.roots:
            traverse(root, np.ones(row_count, bool), 0, len(self.steps))
        return deltas[:-1].cumsum(axis=0)

    def nearest_values(self, raw_values: np.ndarray) -> np.ndarray:
        """Return the grid value in each step nearest to each claim's raw value; ties go to the lower value."""
        values = np.array(self.values)
        upper_index = np.searchsorted(values[:-1], raw_values)
        lower_index = np.maximum(upper_index - 1, 0)
        nearest_index = np.where(
            raw_values - values[lower_index] <= values[upper_index] - raw_values,
            lower_index,
            upper_index,
        )
        edges = np.searchsorted(self.step_of, np.arange(len(self.steps) + 1))
        return values[np.clip(nearest_index, edges[:-1, None], edges[1:, None] - 1)]


def _build_curves(
    model: BoostedModel, axes: Mapping[str, Sequence[float]]
) -> list[_Curve]:
    if (
        not axes
        or not all(axes.values())
        or not set(axes) <= set(model.scaling.features)
    ):
        raise ValueError(
            "name one or more of the model's features, each with one or more values"
        )
    return [_Curve(model, feature, values) for feature, values in axes.items()]


def _split_batches(
    batches: Iterable[pa.RecordBatch], curves: list[_Curve]
) -> Iterator[pa.RecordBatch]:
    batch_size = max(
        1, MAX_MARGINS_PER_BATCH // max(len(curve.steps) for curve in curves)
    )
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _sum_predictions_by_step(
    batches: Iterable[pa.RecordBatch], model: BoostedModel, curves: list[_Curve]
) -> Iterator[pa.RecordBatch]:
    sums = [np.zeros((3, len(curve.steps))) for curve in curves]
    claim_count = 0
    for batch in _split_batches(batches, curves):
        claim_count += batch.num_rows
        inputs = model.scaling.standardise(batch.columns)
        for curve, totals in zip(curves, sums, strict=True):
            margins = curve.margins(inputs, batch.num_rows)
            metrics = (
                margins,
                (1 + np.tanh(margins / 2)) / 2,
                margins >= -ROUNDING_TOLERANCE,
            )
            totals += [metric.sum(axis=1) for metric in metrics]
    for curve, (margin, probability, flagged) in zip(curves, sums, strict=True):
        steps = np.arange(len(margin))
        base_columns = {
            "feature": [curve.feature] * len(steps),
            "step": steps,
            "claims": np.full(len(steps), claim_count),
        }
        yield pa.record_batch(
            {
                **base_columns,
                "margin": margin,
                "probability": probability,
                "flagged": flagged.astype(int),
            }
        )


def compute_partial_dependence(
    inputs: DataFrame,
    model: BoostedModel,
    axes: Mapping[str, Sequence[float]] = CURVE_AXES,
) -> DataFrame:
    """Aggregate predictions per feature and distinct value in ``axes``, with the feature set to that value in all claims.

    ``inputs`` is the output of ``select_model_inputs``. ``point_no`` numbers a feature's values in ascending order
    from 1. Other features are not recomputed. A feature that no tree splits on has a flat curve, and empty input
    returns no rows.
    """
    curves = _build_curves(model, axes)
    points = [
        (curve.feature, point_no, value, step)
        for curve in curves
        for point_no, (value, step) in enumerate(
            zip(curve.values, curve.step_of.tolist(), strict=True), 1
        )
    ]
    schema = "feature string, step long, claims long, margin double, probability double, flagged long"
    partial_sums = inputs.select(*model.scaling.features).mapInArrow(
        partial(_sum_predictions_by_step, model=model, curves=curves), schema
    )
    means = (
        (F.sum(name) / F.sum("claims")).alias(f"mean_{name}")
        for name in ("margin", "probability")
    )
    step_metrics = (
        partial_sums.filter(col("claims") > 0)
        .groupBy("feature", "step")
        .agg(
            F.sum("claims").alias("claim_count"),
            *means,
            F.sum("flagged").alias("flagged_claims"),
        )
    )
    points_df = create_literal_df(
        inputs.sparkSession,
        points,
        "feature string, point_no int, feature_value double, step long",
    )
    return points_df.join(step_metrics, ["feature", "step"]).drop("step")


def _find_counterfactuals_in_batches(
    batches: Iterable[pa.RecordBatch], model: BoostedModel, curves: list[_Curve]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, curves):
        inputs = model.scaling.standardise(batch.drop_columns("claim_id").columns)
        claim_indices = np.arange(batch.num_rows)
        for curve in curves:
            raw_values = batch[curve.feature].to_numpy()
            margins = curve.margins(inputs, batch.num_rows)
            candidates = curve.nearest_values(raw_values)
            is_unflagged = margins < -ROUNDING_TOLERANCE
            nearest_step = np.where(
                is_unflagged, abs(candidates - raw_values), np.inf
            ).argmin(axis=0)
            stays_flagged = ~is_unflagged.any(axis=0)
            counterfactuals = {
                "raw_value": raw_values,
                "tipping_value": pa.array(
                    candidates[nearest_step, claim_indices], mask=stays_flagged
                ),
                "tipping": pa.array(
                    margins[nearest_step, claim_indices], mask=stays_flagged
                ),
                "lowest": margins.min(axis=0),
            }
            yield pa.record_batch(
                {
                    "claim_id": batch["claim_id"],
                    "feature": [curve.feature] * len(raw_values),
                    **counterfactuals,
                }
            )


def find_counterfactuals(
    flagged_inputs: DataFrame,
    model: BoostedModel,
    axes: Mapping[str, Sequence[float]] = CURVE_AXES,
) -> DataFrame:
    """For each claim and feature in ``axes``, find the smallest change to that feature alone that unflags the claim.

    ``flagged_inputs`` holds rows from ``select_model_inputs``. ``tipping_value`` is the grid value nearest to the
    claim's ``raw_value`` with a probability below 0.5, and ``tipping_probability`` is that probability. Both are
    null if even the ``lowest_probability`` on the grid is at least 0.5.
    """
    process_partition = partial(
        _find_counterfactuals_in_batches, model=model, curves=_build_curves(model, axes)
    )
    schema = "claim_id string, feature string, raw_value double, tipping_value double, tipping double, lowest double"
    margins = flagged_inputs.select("claim_id", *model.scaling.features).mapInArrow(
        process_partition, schema
    )
    probabilities = {
        f"{name}_probability": logistic(name) for name in ("tipping", "lowest")
    }
    return margins.withColumns(probabilities).drop("tipping", "lowest")
