"""Tests that line deduplication matches a pure-Python reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest

from rxsieve.llm import line_dedup, queries
from rxsieve.llm.line_dedup import LineDedupSettings
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    collect_texts,
)

FOOTER = "All rights of this made-up page reserved"


def reference_dedup(rows, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        select_canonical_id = max if rule.keep_largest_id else min
        is_duplicate = (
            len(normalize(line)) >= rule.min_length
            and len(doc_ids) >= rule.min_documents
        )
        return not is_duplicate or doc_id in (None, select_canonical_id(doc_ids))

    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


def run_line_dedup(spark, rows, rule=LineDedupSettings()):
    documents_df = make_documents_df(spark, rows)
    return collect_texts(
        line_dedup.apply_keep_bitmaps(
            documents_df, line_dedup.build_keep_bitmaps(documents_df, rule)
        )
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, f"{FOOTER}\nown\n{FOOTER}"),
        (2, f"own\n \t{FOOTER.upper()}\r\n{FOOTER}\nown\n"),
        (3, FOOTER),
        (4, None),
    ]
    bitmaps_df = line_dedup.build_keep_bitmaps(make_documents_df(spark, rows))
    assert sorted(
        bitmaps_df.select(
            "row_key.doc_id", "n_lines", "n_dropped", "keep_runs"
        ).collect()
    ) == [
        (1, 3, 0, [3]),
        (2, 5, 2, [1, 2, 2]),
        (3, 1, 1, [0, 1, 0]),
        (4, 1, 0, [1]),
    ]


def test_length_counts_code_points_and_normalization_is_ascii_only(spark):
    short = "😀" * 19
    long = "😀" * 20
    accented = "é" * 30
    rows = [(1, f"{short}\n{long}\n{accented}"), (2, f"{short}\n{long}\n{accented}")]
    assert run_line_dedup(
        spark, [*rows, (3, f"{short}\n{long}\n{accented.upper()}\n {long}")]
    ) == [
        rows[0],
        (2, f"{short}\n{accented}"),
        (3, f"{short}\n{accented.upper()}\n {long}"),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupSettings(keep_largest_id=True),
        LineDedupSettings(0, 2),
        LineDedupSettings(5, 6),
    ],
)
def test_deduplicates_across_batch_and_partition_boundaries(spark, scattered, rule):
    rng = random.Random(rule.min_documents)

    def make_line():
        return (
            FOOTER
            if rng.random() < 1 / 3
            else rng.choice(["", "tiny", f"The made-up line {rng.randrange(90):04}"])
        )

    rows = [
        (
            rng.choice([None, *range(120)]),
            "\n".join(make_line() for _ in range(rng.randrange(12))),
        )
        for _ in range(150)
    ]
    assert run_line_dedup(spark, rows, rule) == reference_dedup(rows, rule)


def test_edge_case_rows_match_reference(spark):
    long_text = "\n".join(
        FOOTER if index % 2 else f"line {index}" for index in range(30_000)
    )
    rows = [
        *make_edge_case_rows(),
        (20, FOOTER),
        (20, FOOTER),
        (21, FOOTER),
        (None, FOOTER),
        (22, long_text),
    ]
    assert run_line_dedup(spark, rows) == reference_dedup(rows, LineDedupSettings())


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_job_matches_reference(spark, larger_dir):
    expected = reference_dedup(
        read_sample_rows(larger_dir), queries.LINE_DEDUP_SETTINGS
    )
    actual = (
        queries.deduplicated_lines(spark, larger_dir)
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert sort_rows(actual) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
