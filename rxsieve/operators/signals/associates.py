"""Network risk: find members, prescribers and pharmacies whose claims look normal but who are linked to risky entities."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct

from rxsieve.functions.arrays import explode_variants
from rxsieve.operators.common.propagation import smooth_over_graph
from rxsieve.sources.folders import materialize

ENTITY_KINDS = ("member", "prescriber", "pharmacy")
DAMPING = 0.5
TOLERANCE = 1e-9


def _node_id(kind: str) -> Column:
    """Prefix the entity id with the index of its kind, so ids of different kinds do not collide."""
    return concat(lit(str(ENTITY_KINDS.index(kind))), f"{kind}_id")


def compute_network_risk(
    scored: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each entity's ``own_risk`` (its mean claim score) and ``network_risk``.

    A ``damping`` fraction of network risk comes from the neighbours' mean network risk, weighted by shared claim count.
    """
    totals = count("*").alias("claims"), F.sum("ensemble_score").alias("risk")
    triples = materialize(
        scored.groupBy(*(f"{kind}_id" for kind in ENTITY_KINDS)).agg(*totals)
    )
    entity_columns = {
        kind: {"entity_id": col(f"{kind}_id"), "node": _node_id(kind)}
        for kind in ENTITY_KINDS
    }
    entities = materialize(
        triples.select(
            explode_variants("entity_kind", entity_columns), "claims", "risk"
        )
        .groupBy("entity_kind", "entity_id", "node")
        .agg(
            F.sum("claims").alias("claim_count"),
            (F.sum("risk") / F.sum("claims")).alias("own"),
        )
    )
    endpoints = [
        struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in permutations(map(_node_id, ENTITY_KINDS), 2)
    ]
    pairs = triples.select(inline(array(endpoints)), "claims").groupBy(
        "node", "neighbour"
    )
    edges = materialize(pairs.agg(F.sum("claims").alias("weight")))
    return entities.join(
        smooth_over_graph(entities, edges, damping, tolerance), "node"
    ).select(
        "entity_kind",
        "entity_id",
        "claim_count",
        col("degree").alias("neighbour_count"),
        col("own").alias("own_risk"),
        col("smoothed").alias("network_risk"),
    )
