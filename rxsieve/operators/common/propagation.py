"""Smoothing of node values over a weighted graph, similar to personalised PageRank.

The result solves x = (1 - damping) * own + damping * (weighted mean of the neighbours' x). The graph is undirected, so
the iteration has real eigenvalues, and Chebyshev acceleration (Golub and Varga, 1961) roughly halves the iterations.

Edges are partitioned once and cached, so an iteration shuffles only one value per node. A hub's edges are salted
into several slots, each with a copy of its value, and its incoming messages are pre-aggregated in each task.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxsieve.operators.common.joins import join_lookup
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import materialize

LINKS_PER_SLOT = 100_000
MAX_ITERATIONS = 1000


def _one_pass(
    nodes: DataFrame, links: DataFrame, damping: float
) -> tuple[DataFrame, float]:
    """Run one iteration. Return the materialized nodes with the updated ``value`` in ``stepped``, and the max residual."""
    messages = nodes.select(
        "node", "value", explode(sequence(lit(0), col("slots") - 1)).alias("slot")
    )
    neighbour_means = (
        links.join(messages.hint("shuffle_hash"), ["node", "slot"])
        .groupBy(col("neighbour").alias("node"))
        .agg((F.sum(col("weight") * col("value")) / F.sum("weight")).alias("around"))
    )
    next_value = (1 - damping) * col("own") + damping * coalesce("around", "own")
    updated = (
        nodes.join(neighbour_means, "node", "left")
        .withColumn("stepped", next_value)
        .drop("around")
    )
    observation = Observation()
    materialized = materialize(
        updated.observe(
            observation, F.max(F.abs(col("stepped") - col("value"))).alias("residual")
        )
    )
    return materialized, observation.get["residual"]


def smooth_over_graph(
    nodes: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``smoothed`` value, guaranteed accurate to within ``tolerance``.

    Both inputs should be materialized. Each node's initial value is in ``own``, and isolated nodes keep it. ``links``
    must have one row per ``node`` and ``neighbour``, in both directions, with the same positive ``weight``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    degrees = links.groupBy("node").agg(F.count("*").alias("degree"))
    initial_cols = {
        "slots": floor(col("degree") / LINKS_PER_SLOT) + 1,
        "value": col("own"),
        "before": col("own"),
    }
    nodes_with_degree = (
        nodes.select("node", "own").join(degrees, "node", "left").fillna(0, "degree")
    )
    state = materialize(nodes_with_degree.withColumns(initial_cols))
    if state.isEmpty():
        return state.select("node", "degree", col("own").alias("smoothed"))

    salt = pmod(xxhash64("neighbour"), coalesce("slots", lit(1)))
    salted_links = join_lookup(
        links, state.filter("slots > 1").select("node", "slots"), "node"
    ).withColumn("slot", salt)
    cached_links = (
        salted_links.drop("slots")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "node", "slot")
        .persist()
    )
    try:
        # Populate the cache first; only then does the planner use its partitioning.
        cached_links.count()
        omega = 1.0
        for passes in count(1):
            state, residual = _one_pass(state, cached_links, damping)
            if residual * damping / (1 - damping) <= tolerance:
                return state.select("node", "degree", col("stepped").alias("smoothed"))
            if passes == MAX_ITERATIONS:
                raise ArithmeticError(
                    f"values still move by {residual} after {passes} passes"
                )
            extrapolated = col("before") + omega * (col("stepped") - col("before"))
            state = state.withColumns({"value": extrapolated, "before": col("value")})
            omega = 1 / (1 - damping**2 * omega / (2 if passes == 1 else 4))
    finally:
        cached_links.unpersist()
