"""Supervised fraud classifier based on gradient-boosted trees."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, xxhash64

from rxsieve.functions.draws import DEFAULT_SEED
from rxsieve.functions.numeric import indicator, logistic
from rxsieve.operators.evaluation.detectors import BOOSTED, BOOSTED_THRESHOLD
from rxsieve.operators.evaluation.metrics import model_report
from rxsieve.operators.models.boosting import Booster
from rxsieve.operators.models.inputs import Scaling
from rxsieve.operators.models.oversampling import TARGET_RATIO, synthetic_anomalies
from rxsieve.operators.models.sampling import (
    compute_anomaly_weight,
    is_training,
    count_labels,
    stratified_sample,
)
from rxsieve.operators.models.trees import MAX_NODES, Node, Trees
from rxsieve.sources.folders import (
    materialize,
    read_json,
    create_scratch_folder,
    write_json_atomic,
)
from rxsieve.sources.schemas import LABEL
from rxsieve.sources.tables import create_literal_df

MODEL_NAME = "boosted"

# Each task sends its histograms to the driver once per tree, so cap the task count and let partitions grow instead.
ROWS_PER_TASK = 130_000
MAX_TASKS = 96

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingSettings:
    """Classifier hyperparameters. The same claims and settings produce identical trees on any cluster.

    ``oversample_to`` is the target ratio of anomalous to normal rows; 0 disables oversampling.

    Training scans the data once per tree, so it uses a seeded stratified sample of at most ``max_training_rows``
    claims, taken before oversampling; None uses all claims. Rows are distributed across ``partitions`` tasks, or
    more for large inputs. Sums are rounded per task, so the task count affects the fitted model.
    """

    tree_count: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    min_leaf_weight: float = 5.0
    row_share: float = 0.8
    feature_share: float = 0.8
    oversample_to: float = TARGET_RATIO
    max_training_rows: int | None = 100_000
    partitions: int = 4
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.tree_count << (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"{self.tree_count} trees of depth {self.max_depth} could exceed {MAX_NODES} nodes"
            )


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees whose leaf values sum to log-odds, with gain-based importances, test metrics and settings."""

    trees: Trees
    scaling: Scaling
    importances: Mapping[str, float] = field(default_factory=dict)
    metrics: Mapping[str, Any] = field(default_factory=dict)
    settings: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "BoostedModel":
        """Build a classifier from a node table alone. Its thresholds apply to unscaled features."""
        return cls(Trees.from_table(nodes, MODEL_NAME), Scaling.identity())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load a classifier written to ``folder`` by ``save``."""
        metadata = read_json(spark, f"{folder}/model.json")
        trees = Trees.from_table(spark.read.parquet(f"{folder}/nodes"), MODEL_NAME)
        return cls(trees, Scaling(**metadata.pop("scaling")), **metadata)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table as Parquet and the features, scaling, importances, metrics and settings as JSON."""
        self.trees.to_table(spark, MODEL_NAME).write.parquet(f"{folder}/nodes")
        metadata = {
            "scaling": asdict(self.scaling),
            "importances": self.importances,
            "metrics": self.metrics,
        }
        write_json_atomic(
            spark, f"{folder}/model.json", metadata | {"settings": self.settings}
        )

    def margin(self) -> Column:
        """Return the fraud log-odds as an expression over the output of ``select_model_inputs``."""
        return self.trees.leaf_sum_column(self.scaling)

    def with_scores(
        self, inputs: DataFrame, threshold: float = BOOSTED_THRESHOLD
    ) -> DataFrame:
        """Add ``margin``, ``xgb_probability`` and ``xgb_prediction`` to the output of ``select_model_inputs``."""
        return with_probability(inputs.withColumn("margin", self.margin()), threshold)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (its fraction of the total gain), ranked from 1."""
        ranked = sorted(self.importances.items(), key=lambda item: (-item[1], item[0]))
        rows = [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]
        return create_literal_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )


def with_probability(
    margins: DataFrame, threshold: float = BOOSTED_THRESHOLD
) -> DataFrame:
    """Derive ``xgb_probability`` and ``xgb_prediction`` from ``margin``."""
    probabilities = margins.withColumn("xgb_probability", logistic("margin"))
    return probabilities.withColumn(
        "xgb_prediction", indicator(col("xgb_probability") >= threshold)
    )


def _build_training_rows(
    train: DataFrame, scaling: Scaling, settings: BoostingSettings
) -> DataFrame:
    """Union real and synthetic rows, hashing each row's ID into a deterministic pseudorandom ``place``."""
    feature_vector = array(scaling.columns()).alias("features")
    label = col(LABEL).alias("label")
    synthetic = synthetic_anomalies(
        train, scaling, settings.oversample_to, seed=settings.seed
    ).select(xxhash64("sample_no").alias("place"), "features", lit(True).alias("label"))
    real = train.filter(col(LABEL).isNotNull()).select(
        xxhash64("claim_id").alias("place"), feature_vector, label
    )
    return real.unionByName(synthetic)


def _normalise_gains(gains: Mapping[str, float]) -> dict[str, float]:
    total = sum(gains.values()) or 1.0
    return {name: gain / total for name, gain in gains.items()}


def from_mllib(
    spark: SparkSession, gbt_model: GBTClassificationModel, scaling: Scaling
) -> BoostedModel:
    """Convert an MLlib model via its saved node data. MLlib scores are half the log-odds, so leaves are doubled."""
    folder = f"{create_scratch_folder(spark)}/model"
    gbt_model.save(folder)
    tree_weights = gbt_model.treeWeights
    id_bits = gbt_model.getMaxDepth() + 1
    # On very small datasets a tree's sample can be empty. Skip those trees, as they contribute nothing.
    node_data = (
        spark.read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
        .filter(col("rawCount") > 0)
    )

    nodes = []
    depths = defaultdict(int)
    gains = dict.fromkeys(scaling.features, 0.0)
    for row in sorted(
        node_data.toArrow().to_pylist(), key=lambda row: (row["treeID"], row["id"])
    ):
        tree_id = row["treeID"]
        id_offset = row["treeID"] << id_bits
        node = Node.leaf(
            id_offset + row["id"],
            tree_id,
            depths[id_offset + row["id"]],
            row["rawCount"],
        )
        if row["leftChild"] < 0:
            nodes.append(
                node._replace(leaf_value=2 * tree_weights[tree_id] * row["prediction"])
            )
            continue
        feature = scaling.features[row["split"]["featureIndex"]]
        (threshold,) = row["split"]["leftCategoriesOrThreshold"]
        left_id = id_offset + row["leftChild"]
        right_id = id_offset + row["rightChild"]
        nodes.append(node.split(feature, threshold, left_id, right_id))
        depths[left_id] = depths[right_id] = node.node_depth + 1
        gains[feature] += row["gain"] * row["impurityStats"][0]
    return BoostedModel(Trees.of(nodes), scaling, _normalise_gains(gains))


def fit_boosted(
    claims: DataFrame, scaling: Scaling, settings: BoostingSettings = BoostingSettings()
) -> BoostedModel:
    """Fit on materialized ``select_model_inputs`` output, weighting and optionally oversampling the minority class."""
    max_rows = settings.max_training_rows
    scaling = scaling.stabilised()
    train = materialize(
        claims
        if max_rows is None
        else stratified_sample(claims, max_rows, settings.seed)
    )
    normal_count, anomaly_count = count_labels(train)
    if not normal_count or not anomaly_count:
        return _build_constant_model(normal_count, anomaly_count, scaling)

    booster = Booster(
        tree_count=settings.tree_count,
        max_depth=settings.max_depth,
        learning_rate=settings.learning_rate,
        min_leaf_weight=settings.min_leaf_weight,
        row_share=settings.row_share,
        feature_share=settings.feature_share,
        positive_weight=compute_anomaly_weight(normal_count, anomaly_count),
        seed=settings.seed,
    )
    training_rows = materialize(_build_training_rows(train, scaling, settings))
    task_count = max(
        settings.partitions,
        min(math.ceil(training_rows.count() / ROWS_PER_TASK), MAX_TASKS),
    )
    trees, gains = booster.fit(training_rows, scaling.features, task_count)
    if not trees.roots:
        return _build_constant_model(normal_count, anomaly_count, scaling)
    return BoostedModel(
        trees, scaling, _normalise_gains(gains), settings=asdict(settings)
    )


def _build_constant_model(
    normal_count: int, anomaly_count: int, scaling: Scaling
) -> BoostedModel:
    """Build a fallback model that always predicts the smoothed anomaly rate, e.g. for single-class training data."""
    log_odds = math.log((anomaly_count + 0.5) / (normal_count + 0.5))
    leaf = Node.leaf(0, 0, 0, max(1, normal_count + anomaly_count), log_odds)
    return BoostedModel(Trees.of([leaf]), scaling, dict.fromkeys(scaling.features, 0.0))


def train_classifier(
    split_inputs: DataFrame,
    scaling: Scaling,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedModel:
    """Fit on the training split from ``with_split`` and return the model with its test metrics attached."""
    model = fit_boosted(split_inputs.filter(is_training()), scaling, settings)
    report = model_report(
        model.with_scores(split_inputs.filter(~is_training())), [BOOSTED]
    )
    split_counts = split_inputs.agg(
        count_if(is_training()).alias("train_claims"),
        count_if(~is_training()).alias("test_claims"),
        count_if(~is_training() & col(LABEL)).alias("test_anomalies"),
    )
    metrics = split_counts.first().asDict() | report.drop("model_name").first().asDict()
    log.info("classifier on the test claims: %s", metrics)
    return replace(model, metrics=metrics)
