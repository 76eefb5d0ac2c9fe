"""Tests SimHash grouping and its vantage-point tree search against brute-force pairwise comparison."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from rxsieve.llm import queries, simhash, vantage_trees
from rxsieve.operators.common.components import find_component_roots
from rxsieve.sources.folders import materialize
from rxsieve.sources.tables import create_literal_df
from tests.llm.building import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    find_plan_nodes,
    make_random_text,
    read_sample_rows,
    collect_texts,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=2):
    """Return each row's id, hex fingerprint and the minimum id in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, fingerprint in enumerate(fingerprints):
        for j in range(i):
            if (fingerprint ^ fingerprints[j]).bit_count() <= max_distance:
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            min_ids,
            strict=True,
        )
    )


def make_clustered_points(seed):
    """Generate random points, chains of near neighbours and a dense cluster with a third of all points."""
    rng = random.Random(seed)

    def flip_bits(point, bits):
        return point ^ sum(1 << bit for bit in bits)

    points = [rng.getrandbits(64) for _ in range(1000)] + [0, 2**63, 2**64 - 1]
    for _ in range(1000):
        points.append(
            flip_bits(
                rng.choice(points[-40:]), rng.sample(range(64), rng.randint(1, 4))
            )
        )
    points += [
        flip_bits(points[0], rng.sample(range(20), rng.randint(1, 5)))
        for _ in range(1500)
    ]
    return np.unique(np.array(points, np.uint64).view(np.int64))


def brute_force_close_pairs(points, reach):
    left_idx, right_idx = np.nonzero(
        np.triu(
            np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= reach, 1
        )
    )
    return sorted(
        zip(points[left_idx].tolist(), points[right_idx].tolist(), strict=True)
    )


def materialize_fingerprints(spark, points):
    return materialize(
        create_literal_df(spark, zip(points.tolist()), "fingerprint long")
    )


@pytest.mark.parametrize("reach, shard_size", [(1, 10), (2, 300), (3, None)])
def test_pairs_are_exact_across_shard_boundaries(spark, reach, shard_size):
    points = make_clustered_points(reach)
    pairs_df = vantage_trees.find_near_pairs(
        materialize_fingerprints(spark, points), reach, shard_size
    )
    assert sorted(pairs_df.collect()) == brute_force_close_pairs(points, reach)


def test_spanning_links_preserve_components_with_fewer_edges(spark):
    points = make_clustered_points(0)
    pairs_df = create_literal_df(
        spark, brute_force_close_pairs(points, 2), "low long, high long"
    )
    links_df = materialize(
        vantage_trees.find_spanning_links(
            materialize_fingerprints(spark, points), 2, shard_size=1000
        )
    )
    assert links_df.count() < pairs_df.count() / 2
    actual, expected = (
        sorted(find_component_roots(edges_df, "low", "high").collect())
        for edges_df in (links_df, pairs_df)
    )
    assert actual == expected


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    tree, leaves = vantage_trees.build_vp_tree(points, 64)
    n_comparisons = sum(
        len(leaf_queries) * len(leaves[leaf])
        for leaf, leaf_queries in vantage_trees.iter_candidate_leaves(tree, points, 2)
    )
    assert n_comparisons < 0.05 * len(points) ** 2


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark, scattered):
    words = make_random_text(9, 1500).split()
    near_duplicates = [
        (100 + step, " ".join(words[step:] + ["EDIT"] * step).upper())
        for step in range(0, 24, 2)
    ]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + [(200, "one"), (201, "one two"), (202, " One\ttwo\n")]
    )
    groups_df = simhash.find_near_duplicate_groups(make_documents_df(spark, rows))
    expected = reference_groups(rows)
    assert (
        sort_rows(
            groups_df.withColumn(
                "fingerprint", simhash.fingerprint_to_hex("fingerprint")
            ).collect()
        )
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 100})
        > 1
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + [
        (50 + i, make_random_text(4, 30)) for i in range(20)
    ]
    dropped_ids = {3, 4, 7, *range(50, 70)}
    expected = {
        row for row in rows if row[0] not in dropped_ids and row != (None, None)
    }
    assert collect_texts(
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_job_matches_reference(spark, sample_dir):
    assert sort_rows(
        queries.simhash_groups(spark, sample_dir).collect()
    ) == reference_groups(read_sample_rows(sample_dir))


def test_deduplication_shuffles_text_only_once(spark, scattered):
    deduplicated_df = simhash.drop_near_duplicates(
        materialize(make_documents_df(spark, [(1, "a"), (2, "a")]))
    )
    plan_nodes = [
        node
        for node in find_plan_nodes(deduplicated_df, "Join|Exchange|Window|Scan")
        if node != "WindowGroupLimit"
    ]
    assert plan_nodes[: plan_nodes.index("FileScan")] == [
        "SortMergeJoin",
        "Window",
        "Exchange",
    ]
