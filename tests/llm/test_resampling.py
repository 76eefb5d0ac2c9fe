"""Tests importance resampling against a pure-Python reference that scores and sorts all rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rxsieve.llm.resampling import (
    ResamplingSettings,
    find_cutoff_bounds,
    select_sampled_documents,
    resample,
)
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    collect_texts,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_resample(rows, target_rows, settings):
    def hash_ngrams(text):
        words = split_words(text)
        lengths = range(1, settings.longest_run + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % settings.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for _, text in corpus for bucket in hash_ngrams(text))
        for corpus in (rows, target_rows)
    )
    source_size = source_counts.total() + settings.buckets
    target_size = target_counts.total() + settings.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_size / ((count + 1) * target_size)
            )
        )
        for bucket, count in source_counts.items()
    }

    def score_document(doc_id, text):
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        return [
            doc_id,
            len(split_words(text)),
            len(buckets),
            weight,
            weight + gumbel_noise,
            None,
        ]

    scored_rows = [score_document(*row) for row in rows]
    eligible = [row for row in scored_rows if row[1] >= settings.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0, row[2]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row[5] = rank
    return sort_rows(scored_rows)


TARGET_ROWS = [
    (1, make_random_text(1, 3000, vocabulary=40)),
    (2, None),
    (3, "It's été, 12,345 times_over"),
]


@pytest.mark.parametrize(
    "settings",
    [
        ResamplingSettings(),
        ResamplingSettings(longest_run=3, buckets=97, min_words=0, percent=100, seed=1),
        ResamplingSettings(percent=0),
    ],
)
def test_scores_and_ranks_match_reference(spark, scattered, settings):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, make_random_text(n, n % 45, vocabulary=40 + 20 * (n % 7)))
            for n in range(2500)
        ),
    ]
    actual = resample(
        make_documents_df(spark, rows), make_documents_df(spark, TARGET_ROWS), settings
    ).collect()
    assert sort_rows(actual) == reference_resample(rows, TARGET_ROWS, settings)


def test_sample_size_is_exact_with_ties_at_cutoff(spark, scattered):
    rows = [
        *[(7, make_random_text(7, 30))] * 400,
        *((100 + n, make_random_text(n, 30)) for n in range(100)),
    ]
    settings = ResamplingSettings(percent=50)
    actual = resample(
        make_documents_df(spark, rows), make_documents_df(spark, []), settings
    ).collect()
    assert sort_rows(actual) == reference_resample(rows, [], settings)
    assert {row.rank is None for row in actual if row.doc_id == 7} == {True, False}


@pytest.mark.parametrize("wanted", [1, 3333, 20_000])
@pytest.mark.parametrize("accuracy", [2, 10_000])
def test_bounds_contain_cutoff_even_with_low_sketch_accuracy(spark, wanted, accuracy):
    scores_df = spark.range(20_000).select((col("id") * 7919 % 20_000).alias("score"))
    bounds = find_cutoff_bounds(scores_df, wanted, 20_000, accuracy)
    assert bounds.lowest <= 20_000 - wanted <= bounds.highest == 19_999 - bounds.above
    assert accuracy == 2 or bounds.highest - bounds.lowest < 20


@pytest.mark.parametrize("percent", [30, 100])
def test_sampled_documents_preserve_text_and_all_columns(spark, scattered, percent):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, make_random_text(n, 30, vocabulary=40 + n)) for n in range(200)),
    ]
    documents_df = make_documents_df(spark, rows)
    settings = ResamplingSettings(percent=percent)
    sampled_ids = {
        row[0] for row in reference_resample(rows, TARGET_ROWS, settings) if row[5]
    }
    sampled_df = select_sampled_documents(
        documents_df,
        resample(documents_df, make_documents_df(spark, TARGET_ROWS), settings),
    )
    assert collect_texts(sampled_df) == sort_rows(
        row for row in rows if row[0] in sampled_ids
    )


def test_empty_input_returns_no_rows(spark):
    ranked_df = resample(
        make_documents_df(spark, []), make_documents_df(spark, TARGET_ROWS)
    )
    assert (
        ranked_df.collect()
        == select_sampled_documents(make_documents_df(spark, []), ranked_df).collect()
        == []
    )
