"""Tests that the filter audit's counts match applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, get, lit, pmod

from rxsieve.llm.filter_audit import audit_filters, build_posting_lists
from rxsieve.llm.postings import difference, union
from rxsieve.llm.queries import filter_interactions
from rxsieve.sources.tables import create_literal_df
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
)

id_sets = st.sets(st.integers(0, 80))


@given(st.lists(id_sets, max_size=6))
def test_union(sets):
    assert union(*map(sorted, sets)) == sorted(set().union(*sets))


@given(id_sets, id_sets)
def test_difference(ids, excluded_ids):
    assert difference(sorted(ids), sorted(excluded_ids)) == sorted(ids - excluded_ids)


def test_galloping_search_skips_non_overlapping_ranges():
    assert difference([5, 10**14 + 1, 10**15], range(0, 10**16, 2)) == [5, 10**14 + 1]


def reference_audit(evaluated_docs, filters):
    """Compute the expected audit rows from one (part, failed filters, labels) tuple per document."""
    rows, shapley_sums = [], Counter()
    for part in {part for part, _, _ in evaluated_docs}:
        part_docs = [
            (failed, labels)
            for doc_part, failed, labels in evaluated_docs
            if doc_part == part
        ]
        for order in permutations(filters):
            remaining = part_docs
            for step, filter_name in enumerate(order, 1):
                removed = [
                    labels for failed, labels in remaining if filter_name in failed
                ]
                remaining = [
                    (failed, labels)
                    for failed, labels in remaining
                    if filter_name not in failed
                ]
                redundant_count = sum(
                    filter_name in failed for failed, _ in part_docs
                ) - len(removed)
                unique_count = sum(failed == {filter_name} for failed, _ in part_docs)
                removed_per_label = [
                    sum(label in labels for labels in removed)
                    for label in ("good", "toxic")
                ]
                rows.append(
                    (
                        part,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant_count,
                        unique_count,
                        *removed_per_label,
                    )
                )
                shapley_sums[part, filter_name] += len(removed)
    return sort_rows((*row, shapley_sums[row[0], row[1][row[2] - 1]]) for row in rows)


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = (
        other_text or ""
        for other_id, other_text in rows
        if None not in (doc_id, other_id) and other_id < doc_id
    )
    outcomes = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": text in earlier_texts,
    }
    return {name for name, failed in outcomes.items() if failed}


def write_data_folder(spark, data_dir, rows, labels):
    lang = get(
        array(*map(lit, ["en", "en", "de", "", None])),
        pmod("doc_id", lit(5)).cast("int"),
    )
    extra_columns = {
        "lang": lang,
        "part": lit(1),
        "A": lit(True),
        "toxic": lit(1),
        "_digest": lit(""),
    }
    make_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_job_matches_sequential_filtering_in_every_order(spark, scattered, tmp_path):
    rng = random.Random(1)

    def make_text():
        base_text = make_random_text(
            rng.randrange(6), rng.choice([20, 199, 200, 300]), rng.choice([30, 5000])
        )
        return rng.choice([base_text, base_text, base_text.title()]) + rng.choice(
            ["", "", "|", "&"]
        )

    boundary_rows = [
        (50, "a a"),
        (51, "a a a"),
        (52, "ABC" + "😀" * 97),
        (53, "ABC" + "😀" * 96),
    ]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *((100 + index, make_text()) for index in range(250)),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for doc_id in [None, 5, 5, 9999, *range(100, 300)]
    ]

    def get_labels(doc_id):
        label_rows = [row for row in labels if row[0] == doc_id and doc_id is not None]
        return {
            name
            for index, name in ((1, "good"), (2, "toxic"))
            if any(row[index] == 1 for row in label_rows)
        }

    def get_part(doc_id):
        return "" if doc_id is None else ["en", "en", "de", "", ""][doc_id % 5]

    evaluated_docs = [
        (
            get_part(doc_id),
            get_failed_filters(doc_id, text or "", rows),
            get_labels(doc_id),
        )
        for doc_id, text in rows
    ]
    actual = filter_interactions(
        spark, write_data_folder(spark, tmp_path, rows, labels)
    ).collect()
    assert len(actual) == 3 * 120 * 5
    assert sort_rows(actual) == reference_audit(evaluated_docs, "ABCDE")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        filter_interactions(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.fixture
def one_large_part(spark):
    columns = {
        "even": col("id") % 2 == 0,
        "third": col("id") % 3 == 0,
        "part": lit("all"),
    }
    return (
        spark.range(600).withColumns(columns).withColumn("doc_id", col("id") * 10**15)
    )


def test_splits_large_part_into_bounded_id_ranges(scattered, one_large_part):
    id_ranges = sorted(
        build_posting_lists(one_large_part, ["even"]).collect(),
        key=lambda row: row.doc_ids,
    )
    assert max(len(row.doc_ids) for row in id_ranges) <= 23
    assert [
        row.doc_ids[index] // 10**15 for row in id_ranges for index in row.failing[0]
    ] == list(range(0, 600, 2))


def test_shapley_sums_cover_all_orders_when_subset_is_selected(one_large_part):
    actual = audit_filters(
        one_large_part, ["even", "third"], orders=[["third", "even"]]
    ).collect()
    assert sort_rows(actual) == [
        ("all", "third,even", 1, 400, 200, 0, 100, 300),
        ("all", "third,even", 2, 200, 200, 100, 200, 500),
    ]


def test_rejects_too_many_filter_orders(one_large_part):
    with pytest.raises(ValueError, match="steps"):
        audit_filters(one_large_part, "ABCDEFGHI")
