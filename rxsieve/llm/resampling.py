"""Select the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Hashed word n-grams are counted in both corpora. The log ratios of their frequencies form one small array, which is
used to weight documents map-side. Adding Gumbel noise and taking the top scores then samples without replacement.

The score cutoff is found without a global sort. A quantile sketch estimates bounds on it, exact counts on both sides
verify or widen the bounds, and only the rows within them are sorted. Document text is never shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    isnull,
    lit,
    ln,
    make_valid_utf8,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    substring,
    zeroifnull,
)

from rxsieve.llm.batches import (
    Batches,
    map_batches,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.llm.corpus import select_ids_and_texts, filter_by_doc_ids, text_or_empty
from rxsieve.llm.words import build_translation_table, hash_strings, split_words
from rxsieve.operators.common.ordered import row_index, with_window_measures
from rxsieve.sources.folders import materialize

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Logarithms are stored as fixed-point integers (thousandths), so that sums do not depend on summation order.
UNITS = 1000

# Capped because every task holds the full array of log ratios in memory.
MAX_BUCKETS = 1 << 22

# The initial bounds extend this fraction of the rows to either side. The margin grows by the factor after each miss.
INITIAL_MARGIN = 0.0002
MARGIN_GROWTH_FACTOR = 4
SKETCH_ACCURACY = 10_000

# Ascending sort keys that define the sampling order. The row number only breaks ties between rows with the same id.
_SAMPLING_ORDER = ("shortfall", "has_no_id", "known_id", "n_features", "row_no")


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for sampling ``percent`` of the documents with at least ``min_words``, using n-grams up to ``longest_run``."""

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        if (
            self.longest_run < 1
            or not 1 <= self.buckets <= MAX_BUCKETS
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"need runs of a word or more, 1 to {MAX_BUCKETS} buckets, and 0 to 100 percent"
            )

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each n from 1, the n-gram count per text and the flattened bucket ids of all n-grams in text order."""
        offsets, words = split_words(texts, build_translation_table(SEPARATORS))
        word_counts, ngrams = np.diff(offsets), words
        for shift in range(self.longest_run):
            valid_ngrams = ngrams
            if shift:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words[shift:], pa.scalar(" ", words.type)
                )
                remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(
                    len(words)
                )
                valid_ngrams = ngrams.filter(remaining_words[: len(ngrams)] > shift)
            yield np.maximum(word_counts - shift, 0), hash_strings(
                valid_ngrams, self._bucket
            ).view(np.int64)

    def _bucket(self, feature: bytes) -> int:
        return zlib.crc32(feature) % self.buckets


def count_features_per_bucket(
    corpus_df: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count the n-gram features in each hash bucket across the whole corpus."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for _, buckets in settings.features(batch["text"]):
                counts += np.bincount(buckets, minlength=settings.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    texts_df = corpus_df.select(make_valid_utf8(text_or_empty()).alias("text"))
    bucket_sums = (
        map_arrow_partitions(texts_df, count_partition, "bucket long, features long")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    totals = np.zeros(settings.buckets, np.int64)
    totals[bucket_sums[0].to_numpy()] = bucket_sums[1].to_numpy()
    return totals


def compute_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source frequency, with add-one smoothing of both."""
    ratios = (
        (target_counts + 1.0)
        * float(source_counts.sum() + len(source_counts))
        / ((source_counts + 1.0) * float(target_counts.sum() + len(target_counts)))
    )
    return np.array(
        [math.floor(UNITS * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _compute_batch_weights(
    batch: pa.RecordBatch, gains: np.ndarray, settings: ResamplingSettings
) -> pa.RecordBatch:
    counts, buckets = zip(*settings.features(batch["text"]), strict=True)
    gain_sums = (
        np.diff(lengths_to_offsets(gains[bucket_ids])[lengths_to_offsets(ngram_counts)])
        for ngram_counts, bucket_ids in zip(counts, buckets, strict=True)
    )
    n_features = sum(counts)
    metrics = {
        "n_words": counts[0],
        "n_features": n_features,
        "weight": sum(gain_sums) // np.maximum(n_features, 1),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **metrics})


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and ``doc_id``, so that task retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-UNITS * ln(-ln(uniform)))


def compute_importance_scores(
    documents_df: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features``, ``weight`` (mean log ratio) and noisy ``score``."""
    gains = compute_log_ratios(
        count_features_per_bucket(documents_df, settings),
        count_features_per_bucket(target_df, settings),
    )
    schema = "doc_id long, n_words long, n_features long, weight long"
    weights_df = map_batches(
        select_ids_and_texts(documents_df),
        partial(_compute_batch_weights, gains=gains, settings=settings),
        schema,
    )
    return weights_df.withColumn("score", col("weight") + _gumbel_noise(settings.seed))


class CutoffBounds(NamedTuple):
    """An inclusive score range and the exact number of rows ``above`` it."""

    lowest: int
    highest: int
    above: int


def find_cutoff_bounds(
    scores_df: DataFrame,
    sample_size: int,
    total_rows: int,
    accuracy: int = SKETCH_ACCURACY,
) -> CutoffBounds:
    """Find a narrow range guaranteed to contain the ``sample_size``-th highest ``score`` of a materialized DataFrame."""
    score = col("score")
    cutoff_quantile = 1 - sample_size / total_rows
    margin = INITIAL_MARGIN + 1 / total_rows
    while True:
        quantiles = [
            max(0.0, cutoff_quantile - margin),
            min(1.0, cutoff_quantile + margin),
        ]
        lower_bound, upper_bound = scores_df.agg(
            percentile_approx(score, quantiles, accuracy)
        ).first()[0]
        n_above, n_below = scores_df.agg(
            count_if(score > upper_bound), count_if(score < lower_bound)
        ).first()
        if n_above < sample_size <= total_rows - n_below:
            return CutoffBounds(lower_bound, upper_bound, n_above)
        margin *= MARGIN_GROWTH_FACTOR


def _with_positions(df: DataFrame) -> DataFrame:
    return with_window_measures(df, [], _SAMPLING_ORDER, {"place": row_index()})


def _is_within_cutoff(eligible_df: DataFrame, percent: int) -> Column:
    """Return a predicate for the first ``percent`` of ``eligible_df`` in sampling order."""
    total_rows = eligible_df.count()
    sample_size = total_rows * percent // 100
    if not sample_size:
        return lit(False)
    bounds = find_cutoff_bounds(eligible_df, sample_size, total_rows)
    in_bounds_df = materialize(
        eligible_df.filter(col("score").between(bounds.lowest, bounds.highest))
    )
    cutoff_row = (
        _with_positions(in_bounds_df)
        .filter(col("place") == sample_size - bounds.above - 1)
        .first()
    )
    dtypes = dict(eligible_df.dtypes)
    cutoff = struct(
        *(
            lit(cutoff_row[name]).cast(dtypes[name]).alias(name)
            for name in _SAMPLING_ORDER
        )
    )
    return struct(*_SAMPLING_ORDER) <= cutoff


def resample(
    documents_df: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the ``compute_importance_scores`` output with a 1-based ``rank`` for sampled rows and null for the rest.

    The highest scores are sampled, with ties going to the smaller id. Texts are never truncated. A null or empty text
    has no features and a weight of 0. A row with a null ``doc_id`` gets the noise of an empty id and loses ties.
    Duplicate rows are counted and ranked separately. ``target_df`` only needs a ``text`` column; if it is empty, its
    bucket distribution is uniform. Other columns are ignored, and empty input gives empty output.
    """
    scores_df = compute_importance_scores(documents_df, target_df, settings)
    materialized_df = materialize(
        scores_df.withColumn("row_no", monotonically_increasing_id())
    ).withColumns(
        {
            "shortfall": -col("score"),
            "has_no_id": isnull("doc_id"),
            "known_id": zeroifnull("doc_id"),
        }
    )
    is_eligible = col("n_words") >= settings.min_words
    is_sampled = is_eligible & _is_within_cutoff(
        materialized_df.filter(is_eligible), settings.percent
    )
    sampled_df = _with_positions(materialized_df.filter(is_sampled)).select(
        *scores_df.columns, (col("place") + 1).alias("rank")
    )
    return sampled_df.unionByName(
        materialized_df.filter(~is_sampled).select(scores_df.columns),
        allowMissingColumns=True,
    )


def select_sampled_documents(
    documents_df: DataFrame, ranked_df: DataFrame
) -> DataFrame:
    """Return the documents, with all their columns, whose id has a rank in the output of ``resample``.

    If any row with a given id is sampled, all rows with that id are kept. The same applies to null ids.
    """
    return filter_by_doc_ids(documents_df, ranked_df.filter(col("rank").isNotNull()))
