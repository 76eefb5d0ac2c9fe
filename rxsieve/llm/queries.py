"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``conversations`` and
``embeddings``. Some jobs return a per-document digest of their output so that runs can be audited or compared.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    sha2,
    size,
)

from rxsieve.functions.numeric import indicator
from rxsieve.llm import (
    byte_bpe,
    filter_audit,
    instructions,
    jaccard_join,
    line_dedup,
    max_score,
    packing,
    pii,
    resampling,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from rxsieve.llm.bottom_k import BottomKSketcher, sketch_to_hex
from rxsieve.llm.corpus import WORD_PATTERN, text_or_empty
from rxsieve.llm.expressions import total_span_length, find_matches
from rxsieve.llm.tokenizing import TextEncoder, tokenize
from rxsieve.sources.folders import unique_folder_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
STREAM_END_ID = 1

LINE_DEDUP_SETTINGS = line_dedup.LineDedupSettings(
    min_length=20, min_documents=3, keep_largest_id=True
)
SIMHASH_SETTINGS = simhash.SimHashSettings(shingle_words=3, max_distance=2)
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
# Sized so that four average conversations, with about 80% answer tokens, reach all three limits at once.
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=4096, segments=4, loss_tokens=3328)
SKETCHER = BottomKSketcher(k=128, shingle_words=5)
TOXICITY_THRESHOLD = 0.3

PSEUDONYM_SECRET_CONF_KEY = "spark.rxsieve.pseudonyms.secret"
DEMO_SECRET = "for trials only"

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or log a warning and fall back to the public demo secret."""
    if key := spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF_KEY
    )
    return DEMO_SECRET


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of document ids that are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    return toxicity.train_toxicity(read_documents(spark, data_dir), labels_df)


def build_document_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces for packing, each with an ``ids_crc32`` checksum."""
    encoder = TextEncoder(
        documents_df.sparkSession,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        PACKING_END_ID,
    )
    pieces_df = packing.split_examples(tokenize(documents_df, encoder), SEQUENCE_LIMITS)
    return pieces_df.withColumn("ids_crc32", crc32("id_bytes"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded_df = byte_bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        byte_bpe.decode(encoded_df, ranks)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    settings: simhash.SimHashSettings = SIMHASH_SETTINGS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), settings
    )
    return groups_df.withColumn(
        "fingerprint", simhash.fingerprint_to_hex("fingerprint")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, plus the count and kinds of the replaced values."""
    pseudonymised_df = pii.pseudonymise(
        read_documents(spark, data_dir), get_pseudonym_key(spark), report="pii"
    )
    return pseudonymised_df.select(
        "doc_id",
        "text",
        size("pii.kinds").cast("long").alias("n_replaced"),
        "pii.kinds",
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    rule: line_dedup.LineDedupSettings = LINE_DEDUP_SETTINGS,
) -> DataFrame:
    """Deduplicate lines across documents, reporting which lines were dropped and a digest of the remaining text."""
    documents_df = read_documents(spark, data_dir)
    deduplicated_df = line_dedup.apply_keep_bitmaps(
        documents_df, line_dedup.build_keep_bitmaps(documents_df, rule), report="lines"
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "lines.n_lines", "lines.n_dropped", digest, "lines.keep_runs"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the sequence id and offset of each piece."""
    pieces_df = build_document_pieces(read_documents(spark, data_dir), tokenizer_dir)
    packed_df = packing.assign_to_sequences(pieces_df.drop("id_bytes"), SEQUENCE_LIMITS)
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    limits: packing.SequenceLimits = INSTRUCTION_LIMITS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack conversations within token, segment and loss-token limits, returning token ids and a loss mask per piece."""
    encoder = TextEncoder(
        spark,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        PACKING_END_ID,
    )
    pieces_df = instructions.split_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), encoder, limits
    )
    return packing.assign_to_sequences(pieces_df, limits).withColumnRenamed(
        "doc_id", "conv_id"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Train the toxicity classifier and score every document, flagging those in the holdout set."""
    scored_df = toxicity.with_toxicity_score(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = indicator(col("score") >= threshold).alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as one stream of token ids, then read back each document's position and checksum."""
    output_path = output_dir or unique_folder_path(spark, "token-files")
    encoder = TextEncoder(
        spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), STREAM_END_ID
    )
    token_files.write_token_files(read_documents(spark, data_dir), encoder, output_path)
    return (
        token_files.read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("id_bytes"))
        .drop("id_bytes")
    )


def document_sketches(
    spark: SparkSession, data_dir: str, sketches: BottomKSketcher = SKETCHER
) -> DataFrame:
    """Return each document's bottom-k sketch, for storage and later comparison, and its estimated distinct shingle count."""
    sketched_df = sketches.with_sketch(read_documents(spark, data_dir))
    return sketched_df.select(
        "doc_id",
        "sketch",
        sketches.distinct_shingles(col("sketch")).alias("distinct_shingles"),
    )


def source_fingerprints(
    spark: SparkSession,
    data_dir: str,
    part_by: str = "source",
    sketches: BottomKSketcher = SKETCHER,
) -> DataFrame:
    """Merge document sketches into one fingerprint per source and estimate its distinct shingle count."""
    merged_df = sketches.merge_groups(
        sketches.with_sketch(read_documents(spark, data_dir)), [part_by]
    )
    sketch = col("sketch")
    output_columns = {
        "fingerprint": sketch_to_hex(sketch),
        "distinct_shingles": sketches.distinct_shingles(sketch),
    }
    return merged_df.withColumns(output_columns).drop("sketch")


def deduplicated_passages(
    spark: SparkSession,
    data_dir: str,
    rule: suffix_dedup.PassageDedupSettings = suffix_dedup.PassageDedupSettings(),
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, reporting the repeated and removed word spans."""
    documents_df = read_documents(spark, data_dir)
    deduplicated_df = suffix_dedup.drop_duplicate_passages(
        documents_df,
        suffix_dedup.find_repeated_passages(documents_df, rule),
        report="found",
    )
    repeated_spans, removed_spans = (
        coalesce(f"found.{name}", array()) for name in ("repeated", "later")
    )
    return deduplicated_df.select(
        "doc_id",
        total_span_length(repeated_spans).alias("n_repeated_words"),
        total_span_length(removed_spans).alias("n_removed_words"),
        repeated_spans.alias("repeated_spans"),
        removed_spans.alias("removed_spans"),
        "text",
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256.0,
) -> DataFrame:
    """Find the top ``k`` neighbours by quantised inner product of each vector whose id is a multiple of ``query_every``."""
    vectors_df = max_score.quantise(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        "vec_id",
        "embedding",
        scale,
    )
    neighbours_df = max_score.top_k(
        vectors_df.filter(col("id") % query_every == 0),
        vectors_df,
        k,
        exclude_own_id=True,
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def jaccard_groups(
    spark: SparkSession,
    data_dir: str,
    settings: jaccard_join.JaccardSettings = jaccard_join.JaccardSettings(),
) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 80%."""
    return jaccard_join.find_similarity_groups(
        read_documents(spark, data_dir), settings
    )


def resampled_documents(
    spark: SparkSession,
    data_dir: str,
    target: str = "benchmark",
    settings: resampling.ResamplingSettings = resampling.ResamplingSettings(),
) -> DataFrame:
    """Return each document's importance score against the ``target`` table, and its rank if it is in the 10% sample."""
    target_df = spark.read.parquet(f"{data_dir}/{target}.parquet")
    return resampling.resample(
        read_documents(spark, data_dir), target_df, settings
    ).drop("n_words")


def build_text_filters() -> dict[str, Column]:
    """Build rejection predicates: A (too short), B (repetitive), C (excess uppercase), D (markup). Null counts as empty."""
    text = text_or_empty()
    words = find_matches(text, WORD_PATTERN)
    word_count, distinct_word_count = (
        size(word_array).cast("long") for word_array in (words, array_distinct(words))
    )
    return {
        "A": word_count < 200,
        "B": 100 * distinct_word_count < 50 * word_count,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 3 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(
    spark: SparkSession, data_dir: str, part_by: str = "lang"
) -> DataFrame:
    """Report what the text filters and E (exact deduplication) remove per ``part_by`` group, for every filter order."""
    filters = build_text_filters()
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    filter_results_df = filter_audit.evaluate_filters(
        read_documents(spark, data_dir), col(part_by), filters, copy_filter="E"
    )
    labelled_df = filter_audit.with_labels(
        filter_results_df,
        spark.read.parquet(f"{data_dir}/labels.parquet"),
        label_conditions,
    )
    return filter_audit.audit_filters(
        labelled_df, [*filters, "E"], list(label_conditions)
    )
