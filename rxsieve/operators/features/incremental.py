"""Prescriber and pharmacy summaries from totals that can be merged incrementally.

Distinct counts and top-partner shares are not additive, so totals are stored at the (prescriber, pharmacy,
member) grain. Exact summaries are derived from those totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from rxsieve.functions.numeric import money_sum
from rxsieve.operators.features.totals import (
    PAIR_KEYS,
    explode_provider_roles,
    mean_per_claim,
    roll_up,
)

ENTITY_KEYS = ["entity_kind", "entity_id"]


def summarise_entities(links: DataFrame) -> DataFrame:
    """Return one summary row per prescriber or pharmacy. ``links`` may contain duplicate keys."""
    entity_totals = (
        roll_up(links, PAIR_KEYS)
        .select(explode_provider_roles(), "*")
        .groupBy(ENTITY_KEYS)
        .agg(
            F.sum("claims").alias("total_claims"),
            count("*").alias("unique_partners"),
            money_sum("cost").alias("total_cost"),
            mean_per_claim(F.sum("controlled")).alias("controlled_ratio"),
            mean_per_claim(F.max("claims")).alias("top_partner_pct"),
            F.max("last_service_date").alias("last_service_date"),
        )
    )
    entity_members = links.select(explode_provider_roles(), "member_id")
    member_counts = entity_members.groupBy(ENTITY_KEYS).agg(
        count_distinct("member_id").alias("unique_members")
    )
    return entity_totals.join(member_counts, ENTITY_KEYS).select(
        *ENTITY_KEYS,
        "total_claims",
        "unique_members",
        "unique_partners",
        "total_cost",
        "controlled_ratio",
        "top_partner_pct",
        "last_service_date",
    )
