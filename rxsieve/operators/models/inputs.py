"""Selection, cleaning and standardisation of model input features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from rxsieve.functions.numeric import RELATIVE_TOLERANCE
from rxsieve.session import run_concurrently

# Feature columns used by both models, in feature vector order. Label columns are never included.
MODEL_FEATURES = (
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
    "high_refill",
    "plan_paid_ratio",
    "pair_presc_exclusivity",
    "pair_pharm_exclusivity",
    "pair_log_volume",
    "member_class_unique_prescribers",
    "member_unique_pharmacies",
    "member_unique_prescribers",
    "member_controlled_ratio",
    "doctor_shopping_signal",
    "pharmacy_shopping_signal",
    "presc_controlled_ratio",
    "presc_top_pharmacy_pct",
    "presc_avg_mme_per_patient",
    "presc_after_hours_ratio",
    "presc_cost_peer_zscore",
    "presc_claims_per_member",
    "pharm_controlled_ratio",
    "pharm_reversal_rate",
    "pharm_brand_ratio",
    "pharm_after_hours_ratio",
    "pharm_top_prescriber_pct",
    "pharm_cost_peer_zscore",
    "pharm_volume_peer_zscore",
    "pharm_claims_per_member",
    "rule_flags_count",
)

# Number of digits in a mean or standard deviation that are unaffected by Spark's summation order.
STABLE_DIGITS = 7

# Spark skips whole-stage codegen for aggregates with over 100 fields, and each feature's moments need five.
FEATURES_PER_SCAN = 12


def get_available_features(df: DataFrame) -> list[str]:
    """Return the ``MODEL_FEATURES`` present in ``df``."""
    available_columns = set(df.columns)
    return [name for name in MODEL_FEATURES if name in available_columns]


def select_model_inputs(
    features: DataFrame, *passthrough: str, names: Sequence[str] = ()
) -> DataFrame:
    """Select the ``passthrough`` columns and the features in ``names``, defaulting to all available features.

    Features are cast to double, with null and non-finite values replaced by 0.
    """
    dtypes = dict(features.dtypes)

    def build_clean_expr(name: str) -> str:
        if dtypes[name] in ("double", "float"):
            return f"if(abs({name}) < double('inf'), double({name}), 0d) AS {name}"
        return f"double(coalesce({name}, 0)) AS {name}"

    return features.selectExpr(
        *passthrough, *map(build_clean_expr, names or get_available_features(features))
    )


@dataclass(frozen=True)
class Scaling:
    """Standardisation parameters: the mean and population standard deviation of each model feature."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, inputs: DataFrame, names: Sequence[str] = ()) -> "Scaling":
        """Compute scaling parameters from materialized ``select_model_inputs`` output.

        ``names`` defaults to all available features. Constant features get a standard deviation of 0.
        """
        features = list(names) or get_available_features(inputs)

        def compute_moments(start: int) -> Row:
            feature_batch = features[start : start + FEATURES_PER_SCAN]
            return inputs.agg(
                *(
                    expr(f"array(avg({name}), stddev_pop({name}))")
                    for name in feature_batch
                )
            ).first()

        scans = {
            start: partial(compute_moments, start)
            for start in range(0, len(features), FEATURES_PER_SCAN)
        }
        moments = [
            pair
            for row in run_concurrently(inputs.sparkSession, scans).values()
            for pair in row
        ]
        means = [mean or 0.0 for mean, _ in moments]
        stddevs = [
            stddev if stddev and stddev > abs(mean) * RELATIVE_TOLERANCE else 0.0
            for mean, stddev in moments
        ]
        return cls(features, means, stddevs)

    @classmethod
    def identity(cls, features: Sequence[str] = MODEL_FEATURES) -> "Scaling":
        """Return a scaling that leaves feature values unchanged."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    def stabilised(self) -> "Scaling":
        """Return a copy rounded to remove floating-point differences between runs."""
        stddevs = [float(f"{stddev:.{STABLE_DIGITS}g}") for stddev in self.deviations]
        moments = zip(self.means, stddevs, strict=True)
        means = [
            round(mean / stddev, STABLE_DIGITS) * stddev if stddev else 0.0
            for mean, stddev in moments
        ]
        return Scaling(self.features, means, stddevs)

    def _steps(self) -> Iterator[tuple[str, float, float]]:
        """Return each feature's name, mean and scale factor. The factor is 0 for constant features."""
        factors = (1 / stddev if stddev else 0.0 for stddev in self.deviations)
        return zip(self.features, self.means, factors, strict=True)

    def columns(self) -> list[Column]:
        """Return the standardised model input columns under their original names. Adding 0 converts -0.0 to 0.0."""
        return [
            expr(f"({name} - ({mean!r}d)) * {factor!r}d + 0d AS {name}")
            for name, mean, factor in self._steps()
        ]

    def standardise(self, batch: Sequence[pa.Array]) -> dict[str, np.ndarray]:
        """Standardise an Arrow batch of model inputs in a Python worker. NumPy counterpart of ``columns``."""
        params_and_values = zip(self._steps(), batch, strict=True)
        return {
            name: (values.to_numpy() - mean) * factor
            for (name, mean, factor), values in params_and_values
        }

    def standardise_one(self, feature: str, values: np.ndarray) -> np.ndarray:
        """Standardise the values of a single feature."""
        return next(
            (values - mean) * factor
            for name, mean, factor in self._steps()
            if name == feature
        )
