"""Tests that MaxScore matches brute-force scoring while doing less work."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxsieve.llm import max_score
from rxsieve.llm.queries import nearest_embeddings
from rxsieve.sources.tables import create_literal_df

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def make_vectors_df(spark, vectors):
    return create_literal_df(
        spark,
        [(vec_id, list(vec), list(vec.values())) for vec_id, vec in vectors.items()],
        VECTORS_SCHEMA,
    )


def reference_top_k(queries, vectors, k, exclude_own_id=False):
    hits = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(weight * vec.get(term, 0) for term, weight in query.items())
            for vec_id, vec in vectors.items()
        }
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if not (exclude_own_id and vec_id == query_id)
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def make_sparse_vectors(rng, count, weights):
    """Generate sparse vectors with a few common terms and many rare ones."""
    return {
        vec_id: {
            int(rng.paretovariate(0.4)) % 500: rng.choice(weights)
            for _ in range(rng.randrange(12))
        }
        for vec_id in rng.sample(range(-count, 9 * count), count)
    }


def run_search(spark, base_dir, queries, vectors, k, weights_per_segment, **options):
    max_score.write_index(
        make_vectors_df(spark, vectors), f"{base_dir}/index", weights_per_segment
    )
    return sorted(
        max_score.search_index(
            make_vectors_df(spark, queries), f"{base_dir}/index", k, **options
        ).collect()
    )


@pytest.mark.parametrize(
    "weights, k, weights_per_part",
    [(range(1, 30), 5, 10**6), (range(-9, 10), 3, 8000), ((-1, 0, 1), 12, 150)],
)
def test_matches_reference_with_negative_weights_ties_and_duplicates(
    spark, tmp_path, weights, k, weights_per_part
):
    rng = random.Random(k)
    vectors = make_sparse_vectors(rng, 3000 if weights_per_part > 150 else 300, weights)
    vectors |= dict.fromkeys(list(vectors)[::3], {1: 1, 2: 1})
    queries = dict(rng.sample(sorted(vectors.items()), 40)) | {
        10**6: {1: -5, 2: -5, 3: -5},
        10**6 + 1: {9999: 1},
    }
    options = {"exclude_own_id": True, "weights_per_block": weights_per_part}
    actual = run_search(
        spark, tmp_path, queries, vectors, k, weights_per_part, **options
    )
    assert actual == reference_top_k(queries, vectors, k, exclude_own_id=True)


def test_vectors_are_indexed_once_and_cutoffs_prune_later_waves(
    spark, tmp_path, monkeypatch, scattered, configure
):
    rng = random.Random(7)
    merge_input_counts = []
    original_top_per_group = max_score.top_per_group
    vectors = make_sparse_vectors(rng, 3000, range(-3, 4))
    vectors |= dict.fromkeys(list(vectors)[::3], {1: 3, 2: 3})
    queries = dict(rng.sample(sorted(vectors.items()), 10))
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    monkeypatch.setattr(max_score, "WAVE_GROWTH", 4)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(
        max_score,
        "top_per_group",
        lambda *args: merge_input_counts.append(args[0].count())
        or original_top_per_group(*args),
    )

    assert run_search(spark, tmp_path, queries, vectors, 5, 60) == reference_top_k(
        queries, vectors, 5
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert sorted(
        vec_id for (ids,) in index_df.select("ids").collect() for vec_id in ids
    ) == sorted(vectors)
    unpruned_count = (
        5 * len(queries) * index_df.filter("level = 0").rdd.getNumPartitions()
    )
    assert len(merge_input_counts) > 1 and merge_input_counts[-1] < unpruned_count / 3


def test_non_essential_term_is_probed_only_for_competitive_rows(monkeypatch):
    rare_term_weights = {10: 50, 20: 47, 30: 1}
    vectors = [
        {"id": vec_id, "terms": [0], "weights": [2]}
        for vec_id in range(1000)
        if vec_id not in rare_term_weights
    ]
    vectors += [
        {"id": vec_id, "terms": [0, 1], "weights": [2, weight]}
        for vec_id, weight in rare_term_weights.items()
    ]
    probed_rows = []
    original_probe = max_score.Postings.probe
    monkeypatch.setattr(
        max_score.Postings,
        "probe",
        lambda self, rows: probed_rows.extend(rows) or original_probe(self, rows),
    )
    segment = max_score.IndexSegment(
        max_score.build_inverted_index(pa.Table.from_pylist(vectors).sort_by("id"))
    )
    ids, scores = segment.beating({0: 1, 1: 1}, threshold=48)
    assert (ids.tolist(), scores.tolist(), probed_rows) == (
        [10, 20],
        [52, 49],
        [10, 20],
    )


def test_handles_edge_case_embeddings(spark):
    rows = [
        (1, [0.5, -0.001], "x"),
        (1, [0.5, -0.001], "x"),
        (2, [0.25], None),
        (2, [0.125], None),
        (3, [], "x"),
        (4, [-1.0, 0.0, *[9.0] * 20_000], "x"),
        (None, [1.0, 1.0], "x"),
        *(
            (5 + i, vec, "x")
            for i, vec in enumerate([None, [None], [math.nan], [1.0, -math.inf]])
        ),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>, id string"
    )
    vectors_df = max_score.quantise(embeddings_df, "vec_id", "embedding", 256)
    extra_columns_df = vectors_df.withColumns(
        dict.fromkeys(["level", "block", "score", "rank"], vectors_df["id"])
    )
    result_df = max_score.top_k(extra_columns_df.filter("id = 1"), extra_columns_df, 9)
    expected = [
        (1, 1, 1, 128 * 128 + 1),
        (1, 2, 2, 128 * 64),
        (1, 3, 3, 0),
        (1, 4, 4, -128 * 256),
    ]
    assert sorted(result_df.collect()) == expected


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, {1: {0: 1}})
    empty_df = make_vectors_df(spark, {})
    assert (
        max_score.top_k(vectors_df, empty_df, 3).collect()
        == max_score.top_k(empty_df, vectors_df, 3).collect()
        == []
    )


@pytest.mark.parametrize(
    "embeddings, k",
    [
        ([[1e7, 1.0], [0.5, 0.5], [0.25, 1.0]], 5),
        (
            [
                [0.5, 0.5, 1.0],
                [2.0**100, -(2.0**100), 0.5],
                [-3e38, 0.0, 0.0],
                [0.0, 0.0, 0.25],
            ],
            2,
        ),
    ],
)
def test_large_components_are_exact_when_returned_scores_fit_in_long(
    spark, embeddings, k
):
    embeddings_df = create_literal_df(
        spark, enumerate(embeddings), "id long, x array<double>"
    )
    vectors_df = max_score.quantise(embeddings_df, "id", "x", 256)
    reference_vectors = {
        vec_id: dict(enumerate(math.floor(256 * x) for x in vec))
        for vec_id, vec in enumerate(embeddings)
    }
    result_df = max_score.top_k(
        vectors_df.filter("id = 0"), vectors_df, k, exclude_own_id=True
    )
    assert sorted(result_df.collect()) == reference_top_k(
        {0: reference_vectors[0]}, reference_vectors, k, exclude_own_id=True
    )


def test_raises_when_returned_score_overflows_long(spark):
    vectors_df = make_vectors_df(spark, {1: {0: 2**32}})
    with pytest.raises(Exception, match="too large for a long"):
        max_score.top_k(vectors_df, vectors_df, 1).collect()


def test_raises_when_index_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        max_score.search_index(make_vectors_df(spark, {1: {0: 1}}), str(tmp_path), 1)


def test_job_matches_reference(spark, larger_dir):
    rows = pq.read_table(f"{larger_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: dict(enumerate(math.floor(256 * x) for x in row["embedding"]))
        for row in rows
    }
    queries = {vec_id: vec for vec_id, vec in vectors.items() if vec_id % 50 == 0}
    assert sorted(nearest_embeddings(spark, larger_dir).collect()) == reference_top_k(
        queries, vectors, 5, True
    )
