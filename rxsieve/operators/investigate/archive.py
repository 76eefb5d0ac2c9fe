"""Indexed archive of scored claims, laid out to minimise the data scanned per lookup.

Text search uses a trigram index over providers, which are far fewer than claims. Claims are stored three times,
bucketed by claim, pharmacy and prescriber ID, so a key lookup reads only a few pages in one folder. Bloom filters
skip even those reads when a search term is not an existing ID.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)

from rxsieve.operators.common.buckets import BucketedTable
from rxsieve.operators.common.joins import join_lookup, union_all
from rxsieve.operators.common.trigrams import TrigramIndex
from rxsieve.operators.explain.text import collect_top_reasons
from rxsieve.operators.investigate.explorer import ClaimFilter
from rxsieve.session import run_concurrently
from rxsieve.sources.folders import list_names, materialize
from rxsieve.sources.tables import create_literal_df

# Searchable fields for each provider type, keyed by its ID column in the claims table.
PROVIDER_FIELDS = {
    "pharmacy_id": ["pharmacy_id"],
    "prescriber_id": ["prescriber_id", "full_name", "npi"],
}
SEARCH_FIELDS = [
    "claim_id",
    *(field for fields in PROVIDER_FIELDS.values() for field in fields),
]

LISTED_COLUMNS = [
    "service_date",
    "member_id",
    "prescriber_id",
    "full_name",
    "pharmacy_id",
    "drug_name",
    "total_cost",
    "ensemble_score",
    "risk_tier",
]


def _unpivot_provider_fields(claims: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Return one row per ``provider_id`` and searchable ``field`` for the providers referenced by ``claims``."""
    providers = {key: claims.select(key).distinct() for key in PROVIDER_FIELDS}
    providers["prescriber_id"] = providers["prescriber_id"].join(
        prescribers, "prescriber_id", "left"
    )
    return union_all(
        *(
            providers[key]
            .withColumn("provider_id", col(key))
            .unpivot("provider_id", fields, "field", "value")
            for key, fields in PROVIDER_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class Archive:
    """A ``providers`` index and bucketed ``tables``: the claims (``by_<key>``) and optionally their top ``reasons``."""

    tables: dict[str, BucketedTable]
    providers: TrigramIndex

    @staticmethod
    def write(
        scored: DataFrame,
        prescribers: DataFrame,
        contributions: DataFrame | None,
        folder: str,
    ) -> None:
        """Enrich claims with prescriber names, then write the tables and provider index to a new folder."""
        claims = materialize(
            join_lookup(
                scored,
                prescribers.select("prescriber_id", "full_name"),
                "prescriber_id",
            )
        )
        field_values = _unpivot_provider_fields(claims, prescribers)

        def write_table(df: DataFrame, name: str, *sort_columns: str) -> None:
            BucketedTable.write(df, f"{folder}/tables/{name}", *sort_columns)

        jobs = {
            key: partial(write_table, claims, f"by_{key}", key, "claim_id")
            for key in PROVIDER_FIELDS
        }
        jobs["claim_id"] = partial(write_table, claims, "by_claim_id", "claim_id")
        jobs["providers"] = lambda: TrigramIndex.build(
            materialize(field_values), f"{folder}/providers"
        )
        if contributions is not None:
            jobs["reasons"] = lambda: write_table(
                materialize(collect_top_reasons(contributions)), "reasons", "claim_id"
            )
        run_concurrently(scored.sparkSession, jobs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Archive":
        """Load an archive created by ``write``."""
        table_names = list_names(spark, f"{folder}/tables")
        tables = {
            name: BucketedTable.load(spark, f"{folder}/tables/{name}")
            for name in table_names
        }
        return cls(tables, TrigramIndex.load(spark, f"{folder}/providers"))

    def with_ids(self, claim_ids: Collection[str]) -> DataFrame:
        """Look up claims by exact ID."""
        claims = self.tables["by_claim_id"]
        return claims.rows_for(
            create_literal_df(claims.spark, zip(claim_ids), "claim_id string")
        )

    def of_providers(
        self, key: str, terms: Collection[str], fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Return claims whose provider (by ``key``) has any of ``terms`` in ``fields``, with a ``matches`` column."""
        hits = self.providers.containing(terms).filter(
            col("field").isin(*fields or PROVIDER_FIELDS[key])
        )
        matches = collect_list(struct("search_text", "field")).alias("matches")
        matched_providers = materialize(
            hits.groupBy(col("provider_id").alias(key)).agg(matches)
        )
        return join_lookup(
            self.tables[f"by_{key}"].rows_for(matched_providers),
            matched_providers,
            key,
            "inner",
        )

    def passing(self, filters: ClaimFilter) -> DataFrame:
        """Return claims matching ``filters``, using the most selective active ID filter for the lookup."""
        if filters.claim_ids is not None:
            return filters.apply(self.with_ids(filters.claim_ids))
        for key, term in (
            ("prescriber_id", filters.prescriber_text),
            ("pharmacy_id", filters.pharmacy_text),
        ):
            if term:
                return filters.apply(
                    self.of_providers(key, [term], [key]).drop("matches")
                )
        return filters.apply(self.tables["by_claim_id"].all_rows())

    def search(self, terms: Collection[str]) -> DataFrame:
        """Search by exact claim ID or provider field substring, returning one row per distinct term and claim.

        Substring matching ignores case but not accents or whitespace. Terms have no minimum length.
        """
        by_id = self.with_ids(terms).withColumns(
            {"search_text": col("claim_id"), "field": lit("claim_id")}
        )
        searches = {
            key: partial(self.of_providers, key, terms) for key in PROVIDER_FIELDS
        }
        by_provider = union_all(
            *run_concurrently(by_id.sparkSession, searches).values()
        )
        return (
            union_all(by_id, by_provider.select("*", inline("matches")).drop("matches"))
            .groupBy("search_text", "claim_id", *LISTED_COLUMNS)
            .agg(
                *(
                    bool_or(col("field") == field).alias(f"in_{field}")
                    for field in SEARCH_FIELDS
                )
            )
            .withColumn(
                "matched_fields",
                array_compact(array([when(col(f"in_{f}"), f) for f in SEARCH_FIELDS])),
            )
            .select("search_text", "claim_id", "matched_fields", *LISTED_COLUMNS)
        )
