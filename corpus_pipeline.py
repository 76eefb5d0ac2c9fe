"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names; only ``text`` and ``n_chars`` are ever modified.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rxsieve.llm import line_dedup, packing, pii, queries, simhash, toxicity
from rxsieve.sources.folders import scratch_scope, write_and_reload
from rxsieve.sources.versions import open_job_output


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``.

    Only the text is scored, and null text is treated as empty.
    """
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping them only in the last document.

    No rows are dropped. Rows with a null id or text are unchanged.
    """
    return line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, queries.LINE_DEDUP_SETTINGS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near or exact duplicates. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SETTINGS)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. No rows are dropped, and rows without PII are unchanged."""
    return pii.pseudonymise(docs, queries.get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``id_bytes`` and its position in a packed sequence.

    A null text produces only the end-of-text token.
    """
    packed_df = packing.assign_to_sequences(
        queries.build_document_pieces(docs), queries.SEQUENCE_LIMITS
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "id_bytes",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing each result under its stage name and reloading it."""
    docs = queries.read_documents(spark, sf_dir)
    with open_job_output(spark, output_dir, "corpus") as output:
        for name, stage in STAGES:
            with scratch_scope(spark):
                docs = write_and_reload(stage(spark, docs, sf_dir), output.path(name))
    return docs
