"""Tests sparse suffix array deduplication against a brute-force sliding-window reference."""

import random
from collections import defaultdict

import pytest

from rxsieve.llm import queries, suffix_dedup
from rxsieve.llm.suffix_dedup import PassageDedupSettings
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    collect_texts,
)


def reference_passages(rows, window_size):
    """Map each document id that has a repeated window to two sets of word positions.

    The first set covers windows that occur anywhere else; the second covers windows that also occur earlier.
    """
    occurrences_by_window = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = text.encode().split()
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )
    positions_by_doc = defaultdict(lambda: (set(), set()))
    for occurrences in filter(
        lambda occurrences: len(occurrences) > 1, occurrences_by_window.values()
    ):
        for i, (doc_id, start) in enumerate(occurrences):
            for words in positions_by_doc[doc_id][: 1 + bool(i)]:
                words.update(range(start, start + window_size))
    return dict(positions_by_doc)


def expand_spans(spans):
    assert all(
        span.end < next_span.start
        for span, next_span in zip(spans, spans[1:], strict=False)
    )
    return {position for start, end in spans for position in range(start, end)}


def collect_repeated_passages(spark, rows, rule):
    passage_rows = suffix_dedup.find_repeated_passages(
        make_documents_df(spark, rows), rule
    ).collect()
    return {
        row.row_key.doc_id: (expand_spans(row.repeated), expand_spans(row.later))
        for row in passage_rows
    }


def run_suffix_dedup(spark, rows):
    documents_df = make_documents_df(spark, rows)
    return collect_texts(
        suffix_dedup.drop_duplicate_passages(
            documents_df, suffix_dedup.find_repeated_passages(documents_df)
        )
    )


def test_minimum_passage_length_is_fifty_words(spark):
    passage = make_random_text(1, 50)
    too_short = make_random_text(2, 49)
    rows = [
        (1, f"first {passage} then {too_short} end"),
        (2, f"\n Other\n{passage.replace(' ', '  ')}\n\nmiddle {too_short}"),
        (3, f"{passage}"),
    ]
    assert run_suffix_dedup(spark, rows) == [
        rows[0],
        (2, f"\n Other\nmiddle {too_short}"),
        (3, ""),
    ]


@pytest.mark.parametrize(
    "rule, vocabulary, per_bucket",
    [
        (PassageDedupSettings(12, 3), 2, 512),
        (PassageDedupSettings(6, 1), 4, 512),
        (PassageDedupSettings(5, 5), 5, 512),
        (PassageDedupSettings(20, 4), 99, 512),
        (PassageDedupSettings(20, 4), 99, 2),
    ],
)
def test_matches_reference_when_suffixes_interleave_or_span_batches_and_buckets(
    spark, scattered, monkeypatch, rule, vocabulary, per_bucket
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", per_bucket)
    rng = random.Random(vocabulary)
    shared_words = make_random_text(-1, 60, vocabulary).split()

    def make_text(seed):
        start = rng.randrange(40)
        shared_passage = (
            shared_words[start : start + rng.randrange(40)] if seed % 3 == 0 else []
        )
        return " ".join(
            [
                make_random_text(seed, rng.randrange(30), vocabulary),
                *shared_passage,
                make_random_text(-seed - 2, 10, vocabulary),
            ]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(70)] + [
        (70, "la " * 80),
        (71, "tick tock " * 40),
    ]
    assert collect_repeated_passages(spark, rows, rule) == reference_passages(
        rows, rule.min_words
    )


def test_handles_edge_case_rows(spark):
    long_text_suffix = " ".join(make_random_text(6, 100_000).split()[-60:])
    rows = [
        *make_edge_case_rows(),
        (20, f"own {long_text_suffix}"),
        (21, make_random_text(2, 60)),
        *[(22, make_random_text(3, 70))] * 2,
    ]
    expected_changes = {7: "", 20: "own ", 22: ""}
    assert run_suffix_dedup(spark, rows) == sort_rows(
        (doc_id, expected_changes.get(doc_id, text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []


def test_job_removes_duplicate_passages_after_first_occurrence(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    expected = reference_passages(rows, 50)
    texts = dict(rows)
    actual = queries.deduplicated_passages(spark, sample_dir).collect()
    assert len(actual) == len(rows) and len(expected) > 10
    for row in actual:
        repeated, removed = expected.get(row.doc_id, (set(), set()))
        assert (expand_spans(row.repeated_spans), expand_spans(row.removed_spans)) == (
            repeated,
            removed,
        )
        assert (row.n_repeated_words, row.n_removed_words) == (
            len(repeated),
            len(removed),
        )
        assert row.text.split() == [
            word
            for position, word in enumerate(texts[row.doc_id].split())
            if position not in removed
        ]
