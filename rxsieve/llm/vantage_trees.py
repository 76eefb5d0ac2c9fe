"""Exact search for pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node splits its points by their distance to a vantage point. By the triangle inequality, a query at distance
``d`` from that point can only have neighbours within ``reach`` at distances ``d - reach`` to ``d + reach``, so most
branches are pruned. A routing tree built from a sample partitions the fingerprints into shards, and each shard
builds a local tree from its own points. A fingerprint near a boundary also queries the shards on the other side.
The sample only affects load balance: the result is exact for any tree.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxsieve.functions.draws import DEFAULT_SEED, uniform
from rxsieve.llm.batches import (
    Batches,
    map_batches,
    map_arrow_partitions,
    run_start_mask,
)
from rxsieve.session import get_shuffle_partitions

LEAF_SIZE = 256

# Shards should be small enough to use the whole cluster, but not so small that cross-shard queries dominate.
MIN_SHARD_SIZE = 8_192
MAX_SHARD_SIZE = 500_000

# The product of these bounds the sample collected to the driver, regardless of the number of fingerprints.
MAX_SHARDS = 65_536
SAMPLES_PER_SHARD = 64


class Branch(NamedTuple):
    """An internal node. ``inner`` holds points within ``radius`` of ``vantage``. An integer child is a leaf index."""

    vantage: np.uint64
    radius: int
    inner: "Branch | int"
    outer: "Branch | int"


def build_vp_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[Branch | int, list[np.ndarray]]:
    """Build a vantage-point tree over distinct unsigned ``points``. Return its root and the points in each leaf."""
    leaves = []

    def build_node(subset: np.ndarray) -> Branch | int:
        if len(subset) <= leaf_size:
            leaves.append(subset)
            return len(leaves) - 1
        distances = np.bitwise_count(subset ^ subset[0])
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(subset)).argmin())
        return Branch(
            subset[0],
            radius,
            build_node(subset[distances <= radius]),
            build_node(subset[distances > radius]),
        )

    return (
        build_node(np.random.default_rng(DEFAULT_SEED).permutation(np.sort(points))),
        leaves,
    )


def iter_candidate_leaves(
    tree: Branch | int, queries: np.ndarray, reach: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf index with the ``queries`` that may have a neighbour within ``reach`` in that leaf."""
    if not len(queries):
        return
    if isinstance(tree, int):
        yield tree, queries
        return
    distances = np.bitwise_count(queries ^ tree.vantage).astype(np.int16)
    yield from iter_candidate_leaves(
        tree.inner, queries[distances - reach <= tree.radius], reach
    )
    yield from iter_candidate_leaves(
        tree.outer, queries[distances + reach > tree.radius], reach
    )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _build_routing_tree(
    fingerprints: DataFrame, shard_size: int | None
) -> Branch | int:
    count = fingerprints.count()
    rows_per_partition = count // get_shuffle_partitions(fingerprints.sparkSession)
    target_size = shard_size or min(
        max(rows_per_partition, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    target_size = max(target_size, math.ceil(count / MAX_SHARDS))
    sample = fingerprints.filter(
        uniform(DEFAULT_SEED, "vantage", "fingerprint")
        < SAMPLES_PER_SHARD / target_size
    )
    return build_vp_tree(
        _to_uint64(sample.toArrow()["fingerprint"]), min(target_size, SAMPLES_PER_SHARD)
    )[0]


def _route_to_shards(
    batch: pa.RecordBatch, tree: Branch | int, reach: int
) -> pa.RecordBatch:
    """Assign each fingerprint to its home shard and replicate it as a query (``is_visitor``) to candidate shards.

    Only higher-numbered shards get a copy, because each pair only needs to be found from one side.
    """
    points = np.sort(_to_uint64(batch["fingerprint"]))
    home_shards = np.empty(len(points), np.int32)
    for shard, shard_points in iter_candidate_leaves(tree, points, 0):
        home_shards[np.searchsorted(points, shard_points)] = shard
    candidate_shards, groups = zip(
        *iter_candidate_leaves(tree, points, reach), strict=True
    )
    shards = np.repeat(candidate_shards, [len(group) for group in groups]).astype(
        np.int32
    )
    routed = np.concatenate(groups)
    routed_home_shards = home_shards[np.searchsorted(points, routed)]
    columns = {
        "shard": shards,
        "is_visitor": shards != routed_home_shards,
        "fingerprint": routed.view(np.int64),
    }
    return pa.record_batch(columns).filter(shards >= routed_home_shards)


def _split_by_shard(batches: Batches) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Split sorted batches into runs of fingerprints with the same ``shard`` and ``is_visitor``."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(batch["shard"]) | run_start_mask(batch["is_visitor"])
        )
        for start, chunk in zip(
            starts, np.split(_to_uint64(batch["fingerprint"]), starts[1:]), strict=True
        ):
            yield (
                batch["shard"][start].as_py(),
                batch["is_visitor"][start].as_py(),
            ), chunk


def _find_neighbours(
    tree: Branch | int, leaves: list[np.ndarray], queries: np.ndarray, reach: int
) -> np.ndarray:
    """Return a 2 x N array pairing each query with the tree's points within ``reach``, excluding self-matches."""
    matches = [np.empty((2, 0), np.uint64)]
    for leaf, leaf_queries in iter_candidate_leaves(tree, queries, reach):
        query_indices, point_indices = np.nonzero(
            np.bitwise_count(leaf_queries[:, None] ^ leaves[leaf]) <= reach
        )
        matches.append(
            np.stack([leaf_queries[query_indices], leaves[leaf][point_indices]])
        )
    pairs = np.concatenate(matches, axis=1)
    return pairs[:, pairs[0] != pairs[1]]


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to a forest with the same connected components, and so fewer edges than points."""
    points, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(points))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return np.stack([points, points[root]])[:, root != np.arange(len(points))]


def _search_shards(batches: Batches, reach: int, spanning: bool) -> Batches:
    """Index one shard at a time, then query it batch by batch with its own points and those from other shards."""
    indexed_shard = None
    for (shard, is_visitor), group in groupby(_split_by_shard(batches), itemgetter(0)):
        chunks = map(itemgetter(1), group)
        if not is_visitor:
            chunks = list(chunks)
            indexed_shard, (tree, leaves) = shard, build_vp_tree(
                np.concatenate(chunks), LEAF_SIZE
            )
        for queries in chunks if shard == indexed_shard else ():
            pairs = _find_neighbours(tree, leaves, queries, reach)
            edges = (_build_spanning_forest(pairs) if spanning else pairs).astype(
                np.int64
            )
            yield pa.record_batch({"low": edges.min(axis=0), "high": edges.max(axis=0)})


def _run_radius_search(
    fingerprints: DataFrame, reach: int, shard_size: int | None, *, spanning: bool
) -> DataFrame:
    route = partial(
        _route_to_shards,
        tree=_build_routing_tree(fingerprints, shard_size),
        reach=reach,
    )
    routed = map_batches(
        fingerprints, route, "shard int, is_visitor boolean, fingerprint long"
    )
    shards = routed.repartition(get_shuffle_partitions(routed.sparkSession), "shard")
    # The sort key is unique, so a retried task produces the same edges.
    ordered = shards.sortWithinPartitions("shard", "is_visitor", "fingerprint")
    return map_arrow_partitions(
        ordered,
        partial(_search_shards, reach=reach, spanning=spanning),
        "low long, high long",
    )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return every pair ``low`` < ``high`` with a Hamming distance of at most ``max_distance``.

    ``fingerprints`` must be materialized and have a single ``fingerprint`` column of distinct longs.
    """
    return _run_radius_search(
        fingerprints, max_distance, shard_size, spanning=False
    ).distinct()


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as ``find_near_pairs``, about one per point in dense clusters."""
    return _run_radius_search(fingerprints, max_distance, shard_size, spanning=True)
