"""Isolation forest (Liu, Ting and Zhou, 2008) for unsupervised anomaly detection on claims."""

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_schema

from rxsieve.functions.draws import DEFAULT_SEED
from rxsieve.functions.numeric import indicator, safe_divide
from rxsieve.operators.common.ranks import exact_quantile
from rxsieve.operators.models.inputs import Scaling
from rxsieve.operators.models.sampling import sample_claim_ids
from rxsieve.operators.models.trees import Node, Trees
from rxsieve.sources.folders import materialize, read_json, write_json_atomic
from rxsieve.sources.schemas import MODEL_NODES
from rxsieve.sources.tables import create_literal_df

MODEL_NAME = "forest"
EULER_GAMMA = 0.5772156649

# Raw score of a claim whose path length equals the expected path length.
NEUTRAL_SCORE = 0.5

# Treat standardised values within this tolerance as equal, so floating-point noise never causes a split.
MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of training claims to flag."""

    tree_count: int = 200
    claims_per_tree: int = 256
    contamination: float = 0.04
    seed: int = DEFAULT_SEED


def average_path_length(row_count: int) -> float:
    """Return the expected number of splits needed to isolate one of ``row_count`` rows."""
    if row_count <= 2:
        return float(row_count == 2)
    return 2 * (math.log(row_count - 1) + EULER_GAMMA) - 2 * (row_count - 1) / row_count


@dataclass(frozen=True)
class Forest:
    """A trained isolation forest. ``score_range`` holds the minimum and maximum raw training scores, if known."""

    trees: Trees
    scaling: Scaling
    cutoff: float = NEUTRAL_SCORE
    score_range: tuple[float, float] | None = None

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Forest":
        """Build a forest from a node table alone. Its thresholds apply to unscaled features."""
        return cls(Trees.from_table(nodes, MODEL_NAME), Scaling.identity())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        """Load a forest written to ``folder`` by ``save``."""
        metadata = read_json(spark, f"{folder}/model.json")
        trees = Trees.from_table(spark.read.parquet(f"{folder}/nodes"), MODEL_NAME)
        score_range = (
            tuple(metadata["score_range"]) if metadata["score_range"] else None
        )
        return cls(
            trees, Scaling(**metadata["scaling"]), metadata["cutoff"], score_range
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table as Parquet and the features, scaling, cutoff and score range as JSON."""
        self.trees.to_table(spark, MODEL_NAME).write.parquet(f"{folder}/nodes")
        metadata = {
            "scaling": asdict(self.scaling),
            "cutoff": self.cutoff,
            "score_range": self.score_range,
        }
        write_json_atomic(spark, f"{folder}/model.json", metadata)

    def raw_score(self) -> Column:
        """Return the anomaly score for ``select_model_inputs`` output. Shorter paths score higher, up to 1."""
        path_trees = self.trees.with_leaf_values(
            lambda leaf: leaf.node_depth + average_path_length(leaf.cover)
        )
        expected_length = math.fsum(
            average_path_length(root.cover) for root in self.trees.roots
        )
        path_length = path_trees.leaf_sum_column(self.scaling)
        return (
            F.pow(2.0, -path_length / expected_length)
            if expected_length
            else lit(NEUTRAL_SCORE)
        )

    def calibrated(self, scores: DataFrame, contamination: float) -> "Forest":
        """Return a copy with the cutoff and score range fitted to the materialized training ``raw_score`` values."""
        cutoff = exact_quantile(
            scores, [], "raw_score", 1 - contamination, "cutoff"
        ).fillna(NEUTRAL_SCORE)
        return replace(
            self, cutoff=cutoff.first()["cutoff"], score_range=_get_score_range(scores)
        )

    def with_verdict(
        self, scores: DataFrame, score_range: tuple[float, float] | None = None
    ) -> DataFrame:
        """Derive ``if_anomaly_score`` (min-max scaled to [0, 1]) and ``if_prediction`` from ``raw_score``.

        If ``score_range`` is omitted, it is computed from ``scores``, which should then be materialized.
        """
        min_score, max_score = score_range or _get_score_range(scores)
        scaled_score = safe_divide(
            col("raw_score") - min_score, lit(max_score - min_score)
        )
        return scores.withColumns(
            {
                "if_anomaly_score": greatest(least(scaled_score, lit(1.0)), lit(0.0)),
                "if_prediction": indicator(col("raw_score") > self.cutoff),
            }
        )


def _get_score_range(scores: DataFrame) -> tuple[float, float]:
    return tuple(
        scores.agg(F.min("raw_score"), F.max("raw_score")).fillna(NEUTRAL_SCORE).first()
    )


def build_isolation_tree(
    tree_id: int, rows: np.ndarray, features: list[str], seed: int
) -> list[Node]:
    """Recursively split ``rows`` at random until no feature varies or the depth of a balanced tree is reached."""
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(max(len(rows), 2)))
    id_offset = tree_id << (max_depth + 1)

    def build_subtree(node_index: int, depth: int, subset: np.ndarray) -> list[Node]:
        min_values = subset.min(axis=0)
        max_values = subset.max(axis=0)
        candidate_indices = np.flatnonzero(max_values - min_values > MIN_SPREAD)
        leaf = Node.leaf(id_offset + node_index, tree_id, depth, len(subset))
        if depth == max_depth or len(candidate_indices) == 0:
            return [leaf]
        feature_index = rng.choice(candidate_indices)
        threshold = rng.uniform(
            min_values[feature_index], max_values[feature_index] - MIN_SPREAD / 2
        )
        mask = subset[:, feature_index] <= threshold
        left = 2 * node_index
        right = 2 * node_index + 1
        split = leaf.split(
            features[feature_index], threshold, id_offset + left, id_offset + right
        )
        return [
            split,
            *build_subtree(left, depth + 1, subset[mask]),
            *build_subtree(right, depth + 1, subset[~mask]),
        ]

    return build_subtree(1, 0, rows)


def _sample_rows_per_tree(inputs: DataFrame, settings: ForestSettings) -> DataFrame:
    """Draw a uniform subsample for each tree from a shared pool sampled uniformly from all claims."""
    pool_size = min(inputs.count(), settings.tree_count * settings.claims_per_tree)
    # The settings bound the pool size, so broadcast its IDs to avoid shuffling the full claims table.
    pool = inputs.join(
        broadcast(sample_claim_ids(inputs, pool_size, settings.seed)), "claim_id"
    )
    rng = np.random.default_rng(settings.seed)
    assignments = [
        (tree_id, sample_no + 1)
        for tree_id in range(1, settings.tree_count + 1)
        for sample_no in rng.choice(
            pool_size, min(pool_size, settings.claims_per_tree), replace=False
        ).tolist()
    ]
    assignments_df = create_literal_df(
        inputs.sparkSession, assignments, "tree_id long, sample_no int"
    )
    return pool.join(assignments_df, "sample_no")


def fit_forest(
    inputs: DataFrame, scaling: Scaling, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit an uncalibrated forest on materialized ``select_model_inputs`` output. See ``Forest.calibrated``."""
    features = list(scaling.features)
    node_schema = to_arrow_schema(MODEL_NODES)

    def fit_tree(sample: pa.Table) -> pa.Table:
        rows = np.column_stack(
            list(scaling.standardise(sample.select(features).columns).values())
        )
        nodes = build_isolation_tree(
            sample["tree_id"][0].as_py(), rows, features, settings.seed
        )
        return pa.Table.from_pylist(
            [{**node._asdict(), "model_name": MODEL_NAME} for node in nodes],
            node_schema,
        )

    nodes = (
        _sample_rows_per_tree(inputs, settings)
        .groupBy("tree_id")
        .applyInArrow(fit_tree, MODEL_NODES)
    )
    return Forest(Trees.from_table(nodes, MODEL_NAME, allow_empty=True), scaling)


def train_forest(
    inputs: DataFrame, scaling: Scaling, settings: ForestSettings = ForestSettings()
) -> tuple[Forest, DataFrame]:
    """Fit and calibrate a forest on materialized ``select_model_inputs`` output.

    Return the forest and the per-claim ``raw_score`` values used to set its cutoff.
    """
    forest = fit_forest(inputs, scaling, settings)
    scores = materialize(
        inputs.select("claim_id", forest.raw_score().alias("raw_score"))
    )
    return forest.calibrated(scores, settings.contamination), scores
