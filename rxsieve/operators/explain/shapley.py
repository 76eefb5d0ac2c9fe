"""Exact Shapley values for boosted trees (path-dependent TreeSHAP; Lundberg et al., 2020).

A tree's output is a sum over its leaves, each weighted by a product with one factor per feature on its path. For a
known feature, the factor is 1 if the claim satisfies the path's splits on it and 0 otherwise. For an unknown feature,
it is the fraction of training rows that do. The Shapley values of this product depend only on which features
fail the path's splits, so they are precomputed once per leaf and explaining a batch of claims reduces to table
lookups. The same applies to pairwise interactions.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from rxsieve.functions.arrays import explode_variants
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.inputs import MODEL_FEATURES
from rxsieve.operators.models.trees import Node, Trees
from rxsieve.sources.schemas import DOUBLE, build_schema

# Paths with more features than this are computed per claim, since their lookup tables would be too large.
MAX_TABULATED_FEATURES = 8

# Gauss-Legendre points and weights, keyed by point count n. Exact for polynomials of degree below 2n.
_QUADRATURES = {
    count: np.polynomial.legendre.leggauss(count)
    for count in range(1, len(MODEL_FEATURES) // 2 + 2)
}


def base_value(trees: Trees) -> float:
    """Return the expected log-odds when no feature is known, weighting each leaf by its fraction of training rows."""
    root_covers = {root.tree_id: root.cover for root in trees.roots}
    return math.fsum(
        node.leaf_value * node.cover / root_covers[node.tree_id]
        for node in trees.nodes.values()
        if node.is_leaf
    )


def _leaf_shapley_values(
    value: float,
    cover_fractions: np.ndarray,
    mismatch_masks: np.ndarray,
    group_size: int,
) -> np.ndarray:
    """Compute a leaf's Shapley values per group of path features and per bitmask of features that fail the path's splits.

    For a product, they are an integral over the probability that the other features are known (Owen, 1972).
    The integrand is a low-degree polynomial, so Gauss-Legendre quadrature is exact.
    """
    follows_path = 1 - (
        (mismatch_masks >> np.arange(len(cover_fractions))[:, None]) & 1
    )
    points, weights = _QUADRATURES[(len(cover_fractions) + 1) // 2]
    deltas = follows_path - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    groups = np.array(
        list(combinations(range(len(cover_fractions)), group_size)), np.intp
    ).reshape(-1, group_size)
    complement_product = factors.prod(axis=0) / factors[groups].prod(axis=1)
    return (
        value
        / group_size
        * deltas[groups].prod(axis=1)
        * (complement_product @ (weights / 2))
    )


def add_contributions(
    trees: Trees,
    inputs: Mapping[str, np.ndarray],
    totals: Mapping[frozenset[str], np.ndarray],
    leaf_cache: dict[int, np.ndarray],
    group_size: int = 1,
) -> None:
    """Add a batch's Shapley values to ``totals`` in place, or its pairwise interactions if ``group_size`` is 2.

    ``leaf_cache`` stores the per-leaf lookup tables for reuse across batches.
    """

    def accumulate_leaf(
        leaf: Node, path: dict[str, float], mismatch_masks: np.ndarray
    ) -> None:
        cover_fractions = np.fromiter(path.values(), float)
        masks = mismatch_masks.astype(np.intp)
        if len(path) > MAX_TABULATED_FEATURES:
            values = _leaf_shapley_values(
                leaf.leaf_value, cover_fractions, masks, group_size
            )
        else:
            if leaf.node_id not in leaf_cache:
                leaf_cache[leaf.node_id] = _leaf_shapley_values(
                    leaf.leaf_value,
                    cover_fractions,
                    np.arange(1 << len(path)),
                    group_size,
                )
            values = (row.take(masks, mode="clip") for row in leaf_cache[leaf.node_id])
        for group, value in zip(combinations(path, group_size), values, strict=True):
            total = totals[frozenset(group)]
            np.add(total, value, out=total)

    def traverse(
        node: Node, path: dict[str, float], mismatch_masks: np.ndarray
    ) -> None:
        cover_fraction = path.get(node.feature, 1.0)
        feature_bit = 1 << list({**path, node.feature: cover_fraction}).index(
            node.feature
        )
        goes_right = inputs[node.feature] > node.threshold
        for child, is_mismatch in zip(
            trees.children(node), (goes_right, ~goes_right), strict=True
        ):
            visit = accumulate_leaf if child.is_leaf else traverse
            mismatch_bits = is_mismatch.view(np.uint8) * np.min_scalar_type(
                feature_bit
            ).type(feature_bit)
            visit(
                child,
                {**path, node.feature: cover_fraction * child.cover / node.cover},
                mismatch_masks | mismatch_bits,
            )

    for root in trees.roots:
        if not root.is_leaf:
            traverse(root, {}, np.uint8(0))


def explain(inputs: DataFrame, model: BoostedModel) -> DataFrame:
    """Return each claim's ``base_value``, ``margin``, and structs of per-feature ``contributions`` and ``raw_values``."""
    trees = model.trees
    scaling = model.scaling
    features = list(model.scaling.features)

    @arrow_udf(build_schema(**dict.fromkeys(features, DOUBLE)))
    def compute_contributions(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        leaf_cache: dict[int, np.ndarray] = {}
        for batch in batches:
            totals = {frozenset([name]): np.zeros(len(batch[0])) for name in features}
            add_contributions(trees, scaling.standardise(batch), totals, leaf_cache)
            yield pa.StructArray.from_arrays(list(totals.values()), features)

    explained = inputs.select(
        "claim_id",
        lit(base_value(trees)).alias("base_value"),
        compute_contributions(*features).alias("contributions"),
        struct(*features).alias("raw_values"),
    )
    return explained.withColumn(
        "margin", expr(" + contributions.".join(["base_value", *features]))
    )


def get_explained_features(explained: DataFrame) -> list[str]:
    """Return the feature names in the output of ``explain``."""
    return explained.schema["contributions"].dataType.names


def unpivot_contributions(explained: DataFrame) -> DataFrame:
    """Unpivot the output of ``explain`` to one row per claim and feature, as the contribution reports expect."""
    variants = {
        name: {
            "raw_value": col("raw_values")[name],
            "contribution": col("contributions")[name],
        }
        for name in get_explained_features(explained)
    }
    return explained.select(
        "claim_id", explode_variants("feature", variants), "base_value"
    )
