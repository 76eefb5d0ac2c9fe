"""Additive claim totals that can be rolled up from any grain to a coarser one.

Members refill the same prescriptions with the same providers, so totals by ``LINK_KEYS`` have several times fewer
rows than the claims. All profiles are derived from these totals, so the claims are aggregated only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.claims import (
    OPIOID_CLASS,
    has_status,
    is_after_hours,
    is_controlled,
    is_weekend,
    total_mme,
)
from rxsieve.functions.numeric import indicator, money_sum

PAIR_KEYS = ["prescriber_id", "pharmacy_id"]
MEMBER_CLASS_KEYS = ["member_id", "therapeutic_class"]
PAIR_MEMBER_KEYS = [*PAIR_KEYS, "member_id"]
LINK_KEYS = [*PAIR_KEYS, *MEMBER_CLASS_KEYS]

_SUM_COLUMNS = (
    "claims",
    "units",
    "controlled",
    "weekend",
    "after_hours",
    "reversed",
    "rejected",
    "brand",
    "opioid_mme",
)


def to_claim_totals(claims: DataFrame) -> DataFrame:
    """Project each claim onto the totals schema with a count of 1. ``opioid_mme`` is null for non-opioid claims."""
    return claims.select(
        *LINK_KEYS,
        lit(1).alias("claims"),
        col("quantity").alias("units"),
        indicator(is_controlled()).alias("controlled"),
        indicator(is_weekend()).alias("weekend"),
        indicator(is_after_hours()).alias("after_hours"),
        indicator(has_status("reversed")).alias("reversed"),
        indicator(has_status("rejected")).alias("rejected"),
        indicator(col("is_brand")).alias("brand"),
        when(col("therapeutic_class") == OPIOID_CLASS, total_mme()).alias("opioid_mme"),
        col("total_cost").alias("cost"),
        col("service_date").alias("last_service_date"),
    )


def roll_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``totals`` to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        money_sum("cost").alias("cost"),
        F.max("last_service_date").alias("last_service_date"),
    )


def aggregate_totals(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``claims`` into totals by ``keys``, which must be a subset of ``LINK_KEYS``."""
    return roll_up(to_claim_totals(claims), keys)


def mean_per_claim(total: Column) -> Column:
    """Return an aggregate expression over totals that divides ``total`` by the group's claim count."""
    return total / F.sum("claims")


def explode_provider_roles() -> Column:
    """Explode each row into a prescriber and a pharmacy row with ``entity_kind``, ``entity_id`` and ``partner_id``."""
    prescriber = col("prescriber_id")
    pharmacy = col("pharmacy_id")
    roles = {
        "prescriber": {"entity_id": prescriber, "partner_id": pharmacy},
        "pharmacy": {"entity_id": pharmacy, "partner_id": prescriber},
    }
    return explode_variants("entity_kind", roles)
