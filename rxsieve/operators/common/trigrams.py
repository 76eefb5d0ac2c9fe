"""A persisted trigram index for case-insensitive substring search over short values without a full scan.

Each value is indexed by its trigrams and by its two- and one-character suffixes. Search terms of three or more
characters are looked up by their rarest trigram. A shorter term is a prefix of some gram of every matching value, so
it needs one range scan of the sorted table. Postings store the value, so verifying candidates needs no extra read.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
)

from rxsieve.functions.numeric import any_of
from rxsieve.functions.text import fold_case
from rxsieve.operators.common.joins import MAX_NAMED_KEYS, isin_null_safe
from rxsieve.sources.folders import write_clustered
from rxsieve.sources.tables import create_literal_df

NGRAM_SIZE = 3

# Limit the terms per search, since they are inlined as literals in the query plan.
MAX_TEXTS = 200


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index: ``postings`` has one row per ``gram`` and value; ``counts`` has the posting count per gram."""

    postings: DataFrame
    counts: DataFrame

    @classmethod
    def build(cls, values: DataFrame, folder: str) -> "TrigramIndex":
        """Index a stored table's ``value`` column into a new folder. The other columns identify the source record."""
        normalised = values.dropna(subset="value").withColumn(
            "value", fold_case("value")
        )
        starts = sequence(lit(1), greatest(length("value"), lit(1)))
        grams = array_distinct(
            transform(starts, lambda start: substring("value", start, NGRAM_SIZE))
        )
        postings = normalised.withColumn("gram", explode(grams))
        write_clustered(postings, f"{folder}/postings", "gram", *values.columns)
        write_clustered(postings.groupBy("gram").count(), f"{folder}/counts", "gram")
        return cls.load(values.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramIndex":
        """Load an index written by ``build``."""
        return cls(
            spark.read.parquet(f"{folder}/postings"),
            spark.read.parquet(f"{folder}/counts"),
        )

    def containing(self, terms: Iterable[str]) -> DataFrame:
        """Return one row per distinct ``search_text`` and record whose value contains it as a literal substring."""
        term_rows = [(term,) for term in set(terms)]
        if len(term_rows) > MAX_TEXTS:
            raise ValueError(f"search for at most {MAX_TEXTS} texts at once")
        terms_df = create_literal_df(
            self.postings.sparkSession, term_rows, "text string"
        )
        normalised = dict(terms_df.select("text", fold_case("text")).collect())
        grams_by_term = {
            term: [text[i : i + NGRAM_SIZE] for i in range(len(text) - NGRAM_SIZE + 1)]
            for term, text in normalised.items()
        }
        gram = col("gram")
        query_grams = set().union(*grams_by_term.values())
        is_query_gram = (
            isin_null_safe("gram", query_grams)
            if len(query_grams) <= MAX_NAMED_KEYS
            else gram.isin(query_grams)
        )
        gram_counts = dict(self.counts.filter(is_query_gram).collect())

        candidate_filters = {}
        for term, term_grams in grams_by_term.items():
            rarest_gram = min(
                term_grams,
                key=lambda trigram: gram_counts.get(trigram, 0),
                default=None,
            )
            candidate_filters[term] = (
                gram == rarest_gram
                if rarest_gram
                else gram.startswith(normalised[term])
            )
        matches = (
            when(condition & col("value").contains(normalised[term]), term)
            for term, condition in candidate_filters.items()
        )
        return (
            self.postings.filter(any_of(candidate_filters.values()))
            .withColumn(
                "search_text",
                explode(array_compact(array(*matches).cast("array<string>"))),
            )
            .drop("gram", "value")
            .distinct()
        )
