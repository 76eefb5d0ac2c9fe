"""Tests that the toxicity classifier uses only training labels and generalizes to held-out documents.

The toxic words are synthetic placeholders.
"""

import math
import os
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxsieve.llm import queries, toxicity
from rxsieve.llm.toxicity import ToxicityModel, ToxicitySettings
from rxsieve.sources.tables import create_literal_df
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    collect_texts,
)

TOXIC_WORDS = ("snorgle", "blurfhead", "zumpish")
EXAMPLES = [
    (
        n,
        make_random_text(n, 40)
        + (f" {TOXIC_WORDS[n % 3]} " if n % 5 == 0 else " ")
        + make_random_text(-n, 20),
    )
    for n in range(300)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


def train_model(spark, rows, labels):
    return toxicity.train_toxicity(
        make_documents_df(spark, rows),
        create_literal_df(spark, labels, "doc_id long, toxic int"),
    )


def score_texts(spark, model, texts):
    scored_df = toxicity.with_toxicity_score(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 1), (1, None), (999, 1)]
    return train_model(
        spark,
        [*EXAMPLES, (None, "no id"), (998, None)],
        [*LABELS, *invalid_labels, (0, 0), (5, 1)],
    )


def test_ratios_match_naive_bayes_on_document_frequencies(model):
    counts = np.zeros((2, 1 << model.settings.hash_bits))
    for (_, text), (_, label) in zip(EXAMPLES, LABELS, strict=True):
        counts[label, sorted(set(model.settings.hashed_ngrams(text)))] += 1
    totals = counts.sum(axis=1, keepdims=True)
    clean_probs, toxic_probs = (
        counts[:, model.buckets] + model.settings.smoothing * totals / totals.sum()
    ) / totals
    np.testing.assert_allclose(model.ratios, np.log(toxic_probs / clean_probs))
    assert set(model.settings.hashed_ngrams("snorgle")) <= set(model.buckets)


def test_character_ngrams_normalize_case_and_whitespace():
    ngrams = ToxicitySettings().hashed_ngrams
    assert len(ngrams("éé😀")) == 3 + 2 + 1 and len(ngrams("")) == 0
    assert ngrams("Ab\n\n CD").tolist() == ngrams("ab cd").tolist()


def test_detects_toxic_words_in_unseen_forms_and_at_end_of_long_text(spark, model):
    toxic_texts = [
        "You SNORGLE!",
        "such blurfheads",
        "an ordinary sentence. " * 20_000 + "zumpish",
    ]
    clean_texts = [
        make_random_text(1000, 60),
        "an ordinary sentence. " * 20_000,
        "",
        None,
    ]
    scores = score_texts(spark, model, toxic_texts + clean_texts)
    assert [score >= 0.3 for score in scores] == [True] * 3 + [False] * 4
    assert (
        scores[-1] == scores[-2] == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )


def test_score_saturates_with_repeated_ngrams(spark):
    settings = ToxicitySettings(saturation=2.0)
    single_ngram_model = ToxicityModel(
        settings, settings.hashed_ngrams("x").tolist(), [2.0], [0.5], intercept=-1.0
    )
    scores = np.array(
        score_texts(
            spark, single_ngram_model, ["x " * count for count in (0, 1, 2, 4, 100_000)]
        )
    )
    # The n-gram occurs at most 256 times per window.
    np.testing.assert_allclose(
        np.log(scores / (1 - scores)), [-1, 0, 0.5, 1, 3 * 256 / 258 - 1], atol=1e-9
    )


def reference_score(model, text):
    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> 43

    coefficients = dict(
        zip(model.buckets, np.multiply(model.ratios, model.weights), strict=True)
    )
    padded_text = f" {' '.join((text or '').lower().split())} "
    window_scores = []
    for start in range(0, max(1, len(padded_text) - 2 - 256), 256):
        spans = (
            (pos, pos + size)
            for size in (3, 4, 5)
            for pos in range(start, start + 512)
            if pos + size <= len(padded_text)
        )
        counts = Counter(hash_to_bucket(padded_text[begin:end]) for begin, end in spans)
        log_odds = model.intercept + sum(
            coefficients.get(key, 0) * 6 * count / (count + 5)
            for key, count in counts.items()
        )
        window_scores.append(1 / (1 + math.exp(-log_odds)))
    return max(window_scores)


def test_scores_match_reference_implementation(spark, model):
    boundary_texts = [
        "x" * length + " snorgle"
        for length in (*range(245, 260), *range(500, 515), *range(757, 765))
    ]
    texts = [
        None,
        "",
        "É😀",
        f"{make_random_text(1, 400)} ZUMPISH\n{make_random_text(2, 300)} blurfhead snorgle",
        *boundary_texts,
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_max_fit_rows_keeps_all_features_and_detects_toxic_words(spark, model):
    labels_df = create_literal_df(spark, LABELS, "doc_id long, toxic int")
    capped_model = toxicity.train_toxicity(
        make_documents_df(spark, EXAMPLES),
        labels_df,
        ToxicitySettings(max_fit_rows=100),
    )
    assert (capped_model.buckets, capped_model.ratios) == (
        model.buckets,
        model.ratios,
    ) and capped_model.weights != model.weights
    assert [
        score >= 0.3
        for score in score_texts(
            spark, capped_model, [*TOXIC_WORDS, make_random_text(1000, 60)]
        )
    ] == [True] * 3 + [False]


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    clean_rows = [row for row in make_edge_case_rows() if row[0] != 8]
    rows = [*clean_rows, (50, "snorgle"), (50, "snorgle"), (None, "zumpish")]
    assert collect_texts(
        toxicity.drop_toxic(make_documents_df(spark, rows), model, 0.3)
    ) == sort_rows(clean_rows)
    assert score_texts(spark, model, []) == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model


def test_shuffle_join_of_labels_matches_broadcast_join(
    spark, model, scattered, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_BITMAPS", 0)
    shuffle_model = train_model(spark, EXAMPLES[::-1], LABELS)
    assert (shuffle_model.buckets, shuffle_model.ratios) == (
        model.buckets,
        model.ratios,
    )
    np.testing.assert_allclose(shuffle_model.weights, model.weights, atol=1e-3)


def test_label_join_handles_negative_and_extreme_ids(spark, model):
    ids = [-(2**63), 2**63 - 1, *range(-298, 298, 2)]
    unlabelled_rows = [(n, "snorgle") for n in range(-299, 299, 2)]
    rows = [(ids[n], text) for n, text in EXAMPLES]
    remapped_model = train_model(
        spark, rows + unlabelled_rows, [(ids[n], label) for n, label in LABELS]
    )
    assert (remapped_model.buckets, remapped_model.ratios) == (
        model.buckets,
        model.ratios,
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 1), (2, 0), (3, 0), (4, 0)], 0.25)],
)
def test_model_without_features_predicts_constant_score(spark, labels, expected):
    constant_model = train_model(spark, [(n, None) for n in range(5)], labels)
    assert score_texts(spark, constant_model, ["snorgle", None]) == pytest.approx(
        [expected] * 2, abs=1e-9
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    # Flip the held-out labels so that leaking them into training would fail the F1 check.
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{larger_dir}/documents.parquet", tmp_path)

    scored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(scored_rows) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in scored_rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    outcomes = [
        (held_out_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in held_out_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        >= 0.6
    )


@pytest.fixture(scope="module")
def well_trained(spark):
    """Return a model trained on a few thousand labels, and the held-out documents with labels and scores."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    trained_model = queries.train_toxicity_model(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.read_documents(spark, data_dir)
        .filter(queries.is_held_out())
        .join(labels_df, "doc_id")
    )
    return trained_model, sorted(
        toxicity.with_toxicity_score(held_out_df, trained_model).collect()
    )


def test_f1_reaches_93_percent_with_a_few_thousand_labels(well_trained):
    outcomes = [(row.toxic, row.score >= 0.3) for row in well_trained[1]]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        >= 0.93
    )


def test_long_clean_text_does_not_mask_toxicity_or_cause_false_positives(
    spark, well_trained
):
    (trained_model, held_out_rows), rng = well_trained, random.Random(1)
    clean_texts, mixed_texts = [], []
    for true_positive in (
        row for row in held_out_rows if row.toxic and row.score >= 0.3
    ):
        same_lang_texts = [
            row.text
            for row in held_out_rows
            if not row.toxic and row.lang == true_positive.lang
        ]
        words = " ".join(rng.sample(same_lang_texts, len(same_lang_texts))).split()[
            :10_000
        ]
        insert_pos = rng.randrange(10_000)
        clean_texts.append(" ".join(words))
        mixed_texts.append(
            " ".join([*words[:insert_pos], true_positive.text, *words[insert_pos:]])
        )
    assert (
        np.mean(np.array(score_texts(spark, trained_model, mixed_texts)) >= 0.3) >= 0.9
    )
    assert max(score_texts(spark, trained_model, clean_texts)) < 0.3
