"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Inflected or concatenated forms of a word share most of their
features. Term frequencies saturate, as in BM25. A text's score is the maximum over overlapping windows that cover
all of it, so clean text around an insult can neither dilute the score nor accumulate a high score of its own.

Training counts hashed n-grams per class over all labelled texts and selects those whose counts differ significantly.
A bounded sample of the texts is then converted to sparse feature vectors, on which MLlib fits the weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    getbit,
    greatest,
    lit,
    log,
    make_valid_utf8,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from rxsieve.functions.draws import DEFAULT_SEED, uniform
from rxsieve.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    lists_of,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.llm.corpus import select_ids_and_texts, text_or_empty
from rxsieve.sources.folders import (
    materialize,
    read_json,
    create_scratch_folder,
    write_json_atomic,
)

# An odd number near 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Labels are packed into bitmaps of 64 consecutive ids. Up to this many are broadcast to avoid shuffling the texts.
MAX_BROADCAST_BITMAPS = 2_000_000

# Each training iteration is a Spark job, so tasks with fewer rows than this would be mostly overhead.
ROWS_PER_FIT_TASK = 10_000

# The magnitude of the intercept when the training data contains only one class.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction and training parameters for the toxicity classifier.

    An n-gram is selected if its G statistic is at least ``min_evidence`` and its absolute log-count ratio is at least
    ``min_ratio``. The defaults correspond to a 1% significance level and twice the rate in one class. The ratio
    threshold keeps vectors sparse in a large corpus, where even a small class difference in a common n-gram is
    significant. With both at 0, every n-gram is selected. Only ``hash_bits`` bounds the model size.

    Weights are fitted on at most about ``max_fit_rows`` texts, with L2 regularisation strength ``penalty`` relative to
    the summed loss. All repeats of an n-gram together add at most ``saturation`` times as much as its first
    occurrence. Scoring windows have a stride of ``window_step`` characters and are two strides long.
    """

    shortest: int = 3
    longest: int = 5
    hash_bits: int = 21
    min_evidence: float = 6.63
    min_ratio: float = math.log(2)
    max_fit_rows: int = 50_000
    smoothing: float = 2.0
    penalty: float = 2.0
    saturation: float = 5.0
    window_step: int = 256

    def ngrams_by_length(self, text: str) -> list[np.ndarray]:
        """Return, per n-gram length, the hash bucket at each position of the lowercased, whitespace-normalised text."""
        code_points = np.frombuffer(
            f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        hashes_by_length = [code_points * HASH_MULTIPLIER]
        for offset in range(1, self.longest):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
            )
        return [
            (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)
            for hashes in hashes_by_length[self.shortest - 1 :]
        ]

    def hashed_ngrams(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram in the text."""
        return np.concatenate(self.ngrams_by_length(text))

    def saturated(self, counts: np.ndarray) -> np.ndarray:
        """Apply BM25-style term frequency saturation to n-gram ``counts``."""
        return counts * (1 + self.saturation) / (counts + self.saturation)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    A window's log-odds are the intercept plus the sum over ``buckets`` of saturated count x ratio x weight.
    """

    settings: ToxicitySettings
    buckets: Sequence[int] = ()
    ratios: Sequence[float] = ()
    weights: Sequence[float] = ()
    intercept: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        model_dict = read_json(spark, path)
        return cls(
            **{**model_dict, "settings": ToxicitySettings(**model_dict["settings"])}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        write_json_atomic(spark, path, asdict(self))

    def _feature_at(self) -> np.ndarray:
        """Build a lookup array from hash bucket to feature index, with -1 for unselected buckets."""
        bucket_to_feature = np.full(1 << self.settings.hash_bits, -1, np.int32)
        bucket_to_feature[list(self.buckets)] = np.arange(len(self.buckets))
        return bucket_to_feature

    def features_of(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's sorted feature indices and their saturated counts. Runs inside a task."""
        bucket_to_feature = self._feature_at()
        features_by_text = (
            bucket_to_feature[self.settings.hashed_ngrams(text.as_py())]
            for text in texts
        )
        feature_counts = (
            np.unique(features[features >= 0], return_counts=True)
            for features in features_by_text
        )
        return [
            (indices, self.settings.saturated(counts))
            for indices, counts in feature_counts
        ]

    def _worst_window(
        self, text: str, bucket_to_feature: np.ndarray, scaled_weights: np.ndarray
    ) -> float:
        """Return the maximum log-odds over all windows. Window n holds the n-grams that start in stride n or n + 1."""
        stride = self.settings.window_step
        features_by_length = [
            bucket_to_feature[buckets]
            for buckets in self.settings.ngrams_by_length(text)
        ]
        num_windows = max(1, (len(features_by_length[0]) - 1) // stride)
        positions_by_length = [
            np.flatnonzero(features >= 0) for features in features_by_length
        ]
        stride_keys = np.concatenate(
            [
                positions // stride << 32 | features[positions]
                for features, positions in zip(
                    features_by_length, positions_by_length, strict=True
                )
            ]
        )
        keys, counts = np.unique(
            np.concatenate([stride_keys, stride_keys + (1 << 32)]), return_counts=True
        )
        window_scores = np.bincount(
            keys >> 32,
            scaled_weights[keys & 0xFFFFFFFF] * self.settings.saturated(counts),
            num_windows + 1,
        )
        return self.intercept + window_scores[1 : num_windows + 1].max()

    def score(self) -> Column:
        """Return a column with the probability that the row's ``text`` is toxic."""
        scaled_weights = np.multiply(self.ratios, self.weights)

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_to_feature = self._feature_at()
            for texts in batches:
                log_odds = np.array(
                    [
                        self._worst_window(
                            text.as_py(), bucket_to_feature, scaled_weights
                        )
                        for text in texts
                    ]
                )
                yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_probability(make_valid_utf8(text_or_empty()))


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    block_id = shiftright("doc_id", 6)
    bit_position = col("doc_id").bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_position)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    bitmaps = materialize(
        valid_labels.groupBy(block_id.alias("block")).agg(
            bit_or(bit_mask).alias("labelled"),
            bit_or(when(col("toxic") != 0, bit_mask).otherwise(0)).alias("toxic"),
        )
    )
    if bitmaps.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    return (
        select_ids_and_texts(documents)
        .join(bitmaps, block_id == col("block"))
        .filter(getbit("labelled", bit_position) == 1)
        .select(
            "doc_id", "text", getbit("toxic", bit_position).cast("int").alias("label")
        )
    )


def _count_ngrams(batches: Batches, settings: ToxicitySettings) -> Batches:
    """Compute each hash bucket's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros((2, 1 << settings.hash_bits), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            counts[label][settings.hashed_ngrams(text.as_py())] += 1
    buckets = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"bucket": buckets, "clean": counts[0, buckets], "toxic": counts[1, buckets]}
    )


def _compute_log_count_ratios(
    examples: DataFrame, settings: ToxicitySettings
) -> ToxicityModel:
    """Select the discriminative buckets and return a model with their log-count ratios but no weights."""
    partial_counts = map_arrow_partitions(
        examples,
        partial(_count_ngrams, settings=settings),
        "bucket long, clean int, toxic int",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = materialize(partial_counts.groupBy("bucket").agg(*sum_exprs))
    class_totals = counts.agg(*sum_exprs).first().asDict()
    if not all(class_totals.values()):
        return ToxicityModel(settings)

    class_shares = {
        name: total / sum(class_totals.values()) for name, total in class_totals.items()
    }
    bucket_total = col("clean") + col("toxic")
    g_test_terms = (
        col(name) * log(greatest(name, lit(1)) / (bucket_total * share))
        for name, share in class_shares.items()
    )
    # Smooth in proportion to class size, so an uninformative n-gram has a log-count ratio of 0.
    log_rates = {
        name: log(col(name) / share + settings.smoothing)
        for name, share in class_shares.items()
    }
    selected_features = (
        counts.withColumns(
            {
                "evidence": 2 * sum(g_test_terms),
                "ratio": log_rates["toxic"] - log_rates["clean"],
            }
        )
        .filter(
            (col("evidence") >= settings.min_evidence)
            & (F.abs("ratio") >= settings.min_ratio)
        )
        .select("bucket", "ratio")
        .toArrow()
        .sort_by("bucket")
    )
    return ToxicityModel(
        settings,
        selected_features["bucket"].to_pylist(),
        selected_features["ratio"].to_pylist(),
    )


def _build_feature_vectors(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Build sparse ``features`` by writing structs in MLlib's vector layout and reading them back as ``VectorUDT``."""
    ratios = np.array(model.ratios)

    def vectorise(batches: Batches) -> Batches:
        for batch in batches:
            features_by_text, counts = zip(
                *model.features_of(batch["text"]), strict=True
            )
            offsets = lengths_to_offsets(
                [len(features) for features in features_by_text]
            )
            indices = np.concatenate(features_by_text)
            fields = {
                "type": np.zeros(len(features_by_text), np.int8),
                "size": np.full(len(features_by_text), len(ratios), np.int32),
                "indices": lists_of(offsets, indices),
                "values": lists_of(offsets, ratios[indices] * np.concatenate(counts)),
            }
            yield batch.select(["label", "weight"]).append_column(
                "features", pa.record_batch(fields).to_struct_array()
            )

    spark = examples.sparkSession
    path = f"{create_scratch_folder(spark)}/vectors"
    base_schema = "label int, weight double"
    storage_schema = f"{base_schema}, features struct<type: byte, size: int, indices: array<int>, values: array<double>>"
    map_arrow_partitions(examples, vectorise, storage_schema).write.parquet(path)
    return spark.read.schema(
        StructType.fromDDL(base_schema).add("features", VectorUDT())
    ).parquet(path)


def _sample_training_examples(
    examples: DataFrame, clean: int, toxic: int, size: int
) -> DataFrame:
    """Draw a stratified sample of about ``size`` examples, or all of them if there are fewer.

    The minority class gets up to half of the sample, and ``weight`` restores the original class proportions.
    """

    def get_sampling_rate(class_count: int, other_count: int) -> float:
        return min(1.0, max(size / 2, size - other_count) / class_count)

    sampling_rate = when(col("label") == 1, get_sampling_rate(toxic, clean)).otherwise(
        get_sampling_rate(clean, toxic)
    )
    sampled_df = examples.filter(
        uniform(DEFAULT_SEED, "toxicity", "doc_id") <= sampling_rate
    )
    return sampled_df.withColumn(
        "weight", min(1.0, size / (clean + toxic)) / sampling_rate
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the full text of every document whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and labels are skipped, conflicting labels resolve to toxic, and duplicate documents count once per row.
    With no toxic examples every score is close to 0, and with only toxic examples close to 1. If no n-gram is
    selected as a feature, every score is the fraction of toxic examples.
    """
    examples = materialize(_join_labels(documents, labels))
    total_count, toxic_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if toxic_count in (0, total_count):
        return ToxicityModel(
            settings, intercept=MAX_LOG_ODDS if toxic_count else -MAX_LOG_ODDS
        )
    model = _compute_log_count_ratios(examples, settings)
    if not model.buckets:
        return replace(
            model, intercept=math.log(toxic_count / (total_count - toxic_count))
        )

    sample_size = min(total_count, settings.max_fit_rows)
    vectors = _build_feature_vectors(
        _sample_training_examples(
            examples, total_count - toxic_count, toxic_count, sample_size
        ),
        model,
    )
    # Standardisation would undo the scaling by the log-count ratios.
    estimator = LogisticRegression(
        regParam=settings.penalty / sample_size,
        weightCol="weight",
        standardization=False,
        tol=1e-4,
    )
    lr_model = estimator.fit(
        vectors.coalesce(math.ceil(sample_size / ROWS_PER_FIT_TASK))
    )
    return replace(
        model,
        weights=lr_model.coefficients.toArray().tolist(),
        intercept=lr_model.intercept,
    )


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity probability of each text's highest-scoring window.

    The score depends only on the text, so identical texts score the same regardless of id. A null text is treated
    as empty and scored by the intercept alone. Empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("score", model.score())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that ``with_toxicity_score`` scores below ``threshold``, leaving their columns unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score() < threshold)
