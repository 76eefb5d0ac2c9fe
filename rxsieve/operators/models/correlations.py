"""Pairwise correlations among the model features and the label."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sqrt, when

from rxsieve.functions.numeric import is_constant
from rxsieve.operators.models.inputs import get_available_features
from rxsieve.sources.schemas import LABEL
from rxsieve.sources.tables import create_literal_df


def feature_correlations(inputs: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations for the features from ``select_model_inputs`` and the label.

    The correlation is null if either column is constant. Each partition emits its row count, means and centred
    cross-products. These merge exactly, so a single pass is enough.
    """
    names = sorted([*get_available_features(inputs), LABEL])
    indices_a, indices_b = np.triu_indices(len(names), 1)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, origin, sums, products = 0, None, 0.0, 0.0
        for batch in batches:
            values = np.vstack([column.to_numpy() for column in batch.columns])
            # Subtract the first row to keep the products small, and exactly 0 for a constant feature.
            origin = values[:, 0] if origin is None else origin
            offsets = values - origin[:, None]
            count = count + batch.num_rows
            sums = sums + offsets.sum(axis=1)
            products = products + offsets @ offsets.T
        if count:
            means = origin + sums / count
            comoments = products - np.outer(sums, sums) / count
            yield pa.record_batch(
                {
                    "pair": np.arange(len(indices_a)),
                    "rows": np.full(len(indices_a), count),
                    "mean_a": means[indices_a],
                    "mean_b": means[indices_b],
                    "aa": comoments[indices_a, indices_a],
                    "ab": comoments[indices_a, indices_b],
                    "bb": comoments[indices_b, indices_b],
                }
            )

    moments = inputs.select([col(name).cast("double") for name in names]).mapInArrow(
        compute_moments,
        "pair long, rows long, mean_a double, mean_b double, aa double, ab double, bb double",
    )
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(combinations(names, 2))]
    pair_lookup = create_literal_df(
        inputs.sparkSession, pairs, "pair long, feature_a string, feature_b string"
    )
    return pair_lookup.join(_merge_correlations(moments), "pair", "left").drop("pair")


def _merge_correlations(moments: DataFrame) -> DataFrame:
    window = Window.partitionBy("pair")
    count = col("rows")
    global_means = {
        f"overall_{side}": F.sum(count * col(f"mean_{side}")).over(window)
        / F.sum(count).over(window)
        for side in "ab"
    }

    def covariance(left: str, right: str) -> Column:
        mean_deltas = [
            col(f"mean_{side}") - col(f"overall_{side}") for side in (left, right)
        ]
        return F.sum(
            col(left + right) + count * mean_deltas[0] * mean_deltas[1]
        ) / F.sum(count)

    def stddev(side: str) -> Column:
        value = sqrt(covariance(side, side))
        return when(~is_constant(F.max(f"overall_{side}"), value), value)

    coefficient = covariance("a", "b") / (stddev("a") * stddev("b"))
    merged = (
        moments.withColumns(global_means)
        .groupBy("pair")
        .agg(coefficient.alias("correlation"))
    )
    out_of_range = F.abs("correlation") > 1
    return merged.withColumn(
        "correlation",
        when(out_of_range, signum("correlation")).otherwise(col("correlation")),
    )
