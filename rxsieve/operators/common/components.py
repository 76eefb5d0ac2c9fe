"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink by a constant
factor per iteration. Each step is a per-node minimum and a join, so a hub's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rxsieve.operators.common.joins import join_lookup
from rxsieve.sources.folders import materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high_end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high_end").alias("has_lower")
    )
    return nodes.filter((col("degree") > 1) & (col("has_lower") == 1)).isEmpty()


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. The roots themselves are omitted."""
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    stars = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.select(col("high").alias("node"), col("low").alias("root"))
