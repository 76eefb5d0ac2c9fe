"""Schema conventions and helpers shared by all corpus operators.

A documents table has an integer ``doc_id`` and a ``text``. Both are nullable, ids and entire rows may be duplicated,
and additional columns may have any name. Per-row results are therefore keyed by the id plus a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rxsieve.operators.common.joins import join_lookup, bloom_prefilter
from rxsieve.sources.folders import materialize

# Words are delimited by ASCII whitespace.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text and invalid UTF-8 so that Python can always read it."""
    return documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def row_key() -> Column:
    """Build a join key struct of ``doc_id`` and ``text_hash``. It is never null, and is equal for duplicate rows."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return struct(*fields)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results_df``, which has one row per ``row_key``, to the documents as a single struct column.

    Returns the joined DataFrame and the name of that column.
    """
    struct_col = unique_column_name(documents, "finding")
    struct_df = results_df.select(struct("*").alias(struct_col))
    return (
        documents.join(struct_df, row_key() == col(struct_col)["row_key"], how),
        struct_col,
    )


def filter_by_doc_ids(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected_df``, using a null-safe semi join that keeps all columns.

    A Bloom filter is applied first, so few texts are shuffled when the selection is small.
    """
    doc_id = col("doc_id").cast("long")
    ids_df = materialize(selected_df.select(doc_id).distinct())
    struct_df = documents.select(doc_id, struct("*").alias("row"))
    return join_lookup(
        bloom_prefilter(struct_df, ids_df, "doc_id"), ids_df, "doc_id", "semi"
    ).select("row.*")


def rewrite_texts(
    documents: DataFrame,
    result_col: str,
    build_text: Callable[[Column], Column],
    report_col: str | None,
) -> DataFrame:
    """Replace ``text`` with ``build_text`` applied to ``result_col``, leaving the row unchanged where that is null.

    An integer ``n_chars`` column is updated to match. ``result_col`` is dropped, or kept as ``report_col`` if given.
    """
    edited_col = unique_column_name(documents, "edited_text")
    updates = {"text": coalesce(edited_col, "text")}
    if (length_type := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(edited_col).cast(length_type), "n_chars")
    rewritten_df = (
        documents.withColumn(edited_col, build_text(col(result_col)))
        .withColumns(updates)
        .drop(edited_col)
    )
    if report_col == result_col:
        return rewritten_df
    return (
        rewritten_df.withColumn(report_col, col(result_col))
        if report_col
        else rewritten_df
    ).drop(result_col)
