"""The feature table: claims enriched with claim-level features, provider profiles, network features and rule flags."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rxsieve.operators.common.blocks import choose_group_count, lookup_in_blocks
from rxsieve.operators.common.joins import MIN_HASHED_ROWS, KeyedTable, join_lookup
from rxsieve.operators.features import entities, network
from rxsieve.operators.features.claim import (
    CLAIM_FEATURES,
    CLASS_COST_KEYS,
    FILL_INPUT_COLUMNS,
    compute_class_cost_ranks,
    with_broadcast_cost_ranks,
    with_fill_features,
)
from rxsieve.operators.features.entities import PHARMACY_FEATURES, PRESCRIBER_FEATURES
from rxsieve.operators.features.network import NETWORK_FEATURES
from rxsieve.operators.features.rules import RULE_COLUMNS, RULES, with_rules
from rxsieve.operators.features.totals import (
    LINK_KEYS,
    MEMBER_CLASS_KEYS,
    PAIR_KEYS,
    mean_per_claim,
    aggregate_totals,
)
from rxsieve.session import run_concurrently
from rxsieve.sources.folders import materialize, write_clustered
from rxsieve.sources.tables import repartition_to_cores

DERIVED_COLUMNS = (
    *CLAIM_FEATURES,
    *PRESCRIBER_FEATURES,
    *PHARMACY_FEATURES,
    *NETWORK_FEATURES,
    *RULE_COLUMNS,
)

# Text columns in the source tables that no feature uses.
UNUSED_TEXT_COLUMNS = (
    "drug_name",
    "generic_name",
    "diagnosis_code",
    "diagnosis_desc",
    "anomaly_type",
    "address",
)

# Cost ranks up to this size are broadcast to avoid shuffling the claims.
MAX_BROADCAST_BYTES = 128 << 20
BYTES_PER_COST = 22
BYTES_PER_CLASS = 400

_PROFILE_KEYS = {
    "pairs": PAIR_KEYS,
    "prescribers": ["prescriber_id"],
    "pharmacies": ["pharmacy_id"],
    "members": ["member_id"],
    "member_classes": MEMBER_CLASS_KEYS,
    "cost_ranks": CLASS_COST_KEYS,
}


def _can_broadcast(cost_ranks: DataFrame) -> bool:
    class_count, cost_count = (
        cost_ranks.groupBy("therapeutic_class")
        .count()
        .agg(count("*"), F.sum("count"))
        .first()
    )
    return (
        class_count * BYTES_PER_CLASS + (cost_count or 0) * BYTES_PER_COST
        <= MAX_BROADCAST_BYTES
    )


@dataclass(frozen=True)
class Profiles:
    """Aggregate lookup tables for the features that depend on other claims.

    ``are_large`` and ``has_few_costs`` only select the join strategy; both are false when the table sizes are unknown.
    ``links`` holds the totals that the tables were built from and is not saved.
    """

    pairs: DataFrame
    prescribers: DataFrame
    pharmacies: DataFrame
    members: DataFrame
    member_classes: DataFrame
    cost_ranks: DataFrame
    are_large: bool = False
    has_few_costs: bool = False
    links: DataFrame | None = None

    @classmethod
    def build(
        cls, claims: DataFrame, prescribers: DataFrame, pharmacies: DataFrame
    ) -> "Profiles":
        """Build profiles from ``claims``, excluding the prescriber and pharmacy median costs."""
        spark = claims.sparkSession

        def build_link_profiles() -> dict[str, DataFrame | bool]:
            links = materialize(aggregate_totals(claims, LINK_KEYS))
            builders = {
                "prescribers": lambda: entities.build_prescriber_profiles(
                    links, prescribers
                ),
                "pharmacies": lambda: entities.build_pharmacy_profiles(
                    links, pharmacies
                ),
                "are_large": lambda: links.count() >= MIN_HASHED_ROWS,
                "pairs": lambda: network.count_claims_by_pair(links),
                "members": lambda: network.compute_member_totals(links),
                "member_classes": lambda: network.compute_member_class_totals(links),
            }
            return {"links": links, **run_concurrently(spark, builders)}

        def build_cost_ranks() -> dict[str, DataFrame | bool]:
            ranks = materialize(compute_class_cost_ranks(claims))
            return {"cost_ranks": ranks, "has_few_costs": _can_broadcast(ranks)}

        results = run_concurrently(
            spark, {"links": build_link_profiles, "costs": build_cost_ranks}
        )
        return cls(**results["links"], **results["costs"])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Profiles":
        """Load the tables that ``save`` wrote to ``folder``."""
        return cls(
            **{name: spark.read.parquet(f"{folder}/{name}") for name in _PROFILE_KEYS}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each table to ``folder``, clustered by its keys."""
        writes = {
            name: partial(
                write_clustered, getattr(self, name), f"{folder}/{name}", *keys
            )
            for name, keys in _PROFILE_KEYS.items()
        }
        run_concurrently(spark, writes)

    def measured(self) -> "Profiles":
        """Return saved profiles with join strategy flags set, for joining to as many claims as they were built from."""
        are_large = self.member_classes.count() >= MIN_HASHED_ROWS
        return replace(
            self, are_large=are_large, has_few_costs=_can_broadcast(self.cost_ranks)
        )

    def with_medians(self, claims: DataFrame) -> "Profiles":
        """Add exact prescriber and pharmacy median costs. These are the most expensive columns; no model uses them."""
        builders = {
            "prescribers": lambda: entities.prescriber_profile(
                self.prescribers, claims
            ),
            "pharmacies": lambda: entities.pharmacy_profile(self.pharmacies, claims),
        }
        return replace(self, **run_concurrently(claims.sparkSession, builders))

    @contextmanager
    def serving(self) -> Iterator[Callable[[DataFrame], "Profiles"]]:
        """Yield a function that filters saved profiles to the rows needed by a batch of claims.

        Within the context, each table is fully scanned at most once, regardless of the number of batches.
        """
        tables = {
            name: KeyedTable(getattr(self, name), keys)
            for name, keys in _PROFILE_KEYS.items()
        }

        def lookup_profiles(claims: DataFrame) -> Profiles:
            lookups = {
                name: partial(table.rows_for, claims) for name, table in tables.items()
            }
            return Profiles(**run_concurrently(claims.sparkSession, lookups))

        try:
            yield lookup_profiles
        finally:
            for table in tables.values():
                table.close()

    def covering(self, claims: DataFrame) -> "Profiles":
        """Return profiles that cover the join keys of out-of-sample ``claims``.

        Entity profiles are joined to claims through the pair and member-class tables. Missing keys are
        added to those tables, so a known prescriber at a new pharmacy keeps their profile.
        """
        return replace(
            self,
            pairs=join_lookup(
                claims.select(PAIR_KEYS).distinct(), self.pairs, PAIR_KEYS
            ),
            member_classes=join_lookup(
                claims.select(MEMBER_CLASS_KEYS).distinct(),
                self.member_classes,
                MEMBER_CLASS_KEYS,
            ),
        )


def with_features(
    claims: DataFrame,
    drugs: DataFrame,
    profiles: Profiles,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add the ``DERIVED_COLUMNS``.

    The six profile tables are pre-joined into three, so the claims are shuffled only three times even when
    none is small enough to broadcast. The widest table is joined last. Cost ranks that are known to be small
    are broadcast instead, after the other two joins.

    Large tables use sort-merge joins. Sorting clusters the claims first by member and then by prescriber-pharmacy pair,
    which greatly improves compression in the second shuffle and in the stored output.
    """
    shopping_signals = network.with_shopping_signals(
        profiles.member_classes, profiles.members
    )
    provider_features = network.with_exclusivity(
        profiles.pairs, profiles.prescribers, profiles.pharmacies
    )
    joined = (
        claims
        if profiles.has_few_costs
        else join_lookup(claims, profiles.cost_ranks, CLASS_COST_KEYS)
    )
    for table, keys in (
        (shopping_signals, MEMBER_CLASS_KEYS),
        (provider_features, PAIR_KEYS),
    ):
        joined = join_lookup(
            joined, table.hint("merge") if profiles.are_large else table, keys
        )
    return _finalise_features(joined, claims.columns, drugs, profiles, thresholds)


def with_in_sample_features(
    claims: DataFrame,
    drugs: DataFrame,
    profiles: Profiles,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Add features to some or all of the claims that ``profiles`` were built from, returning at least ``columns``.

    This is the in-sample variant of ``with_features``. All links are known, so member signals can be partitioned by
    prescriber. Large inputs are then joined to all profiles in a single shuffle, as compressed blocks. If a prescriber
    has too many claims for one task, this falls back to the regular joins, which split skewed keys.
    """
    group_count = profiles.are_large and choose_group_count(
        profiles.links, "prescriber_id", "claims"
    )
    if not group_count:
        return with_features(repartition_to_cores(claims, "claim_id"), drugs, profiles)

    def prune_columns(df: DataFrame) -> DataFrame:
        rule_features = (rule.feature for rule in RULES.values())
        required_columns = {
            *(df.columns if columns is None else columns),
            *LINK_KEYS,
            *FILL_INPUT_COLUMNS,
            *rule_features,
        }
        return df.select([name for name in df.columns if name in required_columns])

    claims = prune_columns(claims)
    shopping_signals = network.with_shopping_signals(
        profiles.member_classes, profiles.members
    )
    provider_features = network.with_exclusivity(
        profiles.pairs, profiles.prescribers, profiles.pharmacies
    )
    member_features = join_lookup(
        profiles.links.select(LINK_KEYS), shopping_signals, MEMBER_CLASS_KEYS
    )
    ranked = (
        claims
        if profiles.has_few_costs
        else join_lookup(claims, profiles.cost_ranks, CLASS_COST_KEYS)
    )
    lookups = [
        (prune_columns(provider_features), PAIR_KEYS),
        (prune_columns(member_features), LINK_KEYS),
    ]
    return _finalise_features(
        lookup_in_blocks(ranked, lookups, "prescriber_id", group_count),
        claims.columns,
        drugs,
        profiles,
    )


def _finalise_features(
    joined: DataFrame,
    claim_columns: Collection[str],
    drugs: DataFrame,
    profiles: Profiles,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add the remaining features after the profile joins, and select ``claim_columns`` and the derived columns."""
    if profiles.has_few_costs:
        joined = with_broadcast_cost_ranks(joined, profiles.cost_ranks)
    features = with_rules(with_fill_features(joined, drugs), thresholds)
    available_columns = set(features.columns)
    return features.select(
        *claim_columns, *(name for name in DERIVED_COLUMNS if name in available_columns)
    )


def build_rule_inputs(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Build the features that the rules use, which require neither provider profiles nor cost ranks."""
    links = network.build_network_links(claims)
    pharmacies = links.groupBy("pharmacy_id").agg(
        mean_per_claim(F.sum("controlled")).alias("pharm_controlled_ratio")
    )
    return with_fill_features(
        join_lookup(
            network.with_network_features(claims, links), pharmacies, "pharmacy_id"
        ),
        drugs,
    )
