"""Prepare conversations for sequence packing, with a loss mask that covers only the assistant turns."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rxsieve.llm.batches import pack_token_ids, map_batches
from rxsieve.llm.corpus import text_or_empty
from rxsieve.llm.packing import SequenceLimits, split_examples
from rxsieve.llm.tokenizing import BYTES_PER_ID, TextEncoder
from rxsieve.operators.common.ordered import with_window_measures, sum_before
from rxsieve.sources.folders import materialize

ASSISTANT_ROLE = "assistant"

# Null turn numbers sort last.
_NULL_TURN_NUMBER = 2**63 - 1


def _encode_turns(turns_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "id_bytes", pack_token_ids(*encoder.encode(batch["text"]))
        )

    texts_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_NUMBER)).alias("turn"),
        col("role").eqNullSafe(ASSISTANT_ROLE).alias("is_answer"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    encoded_df = map_batches(
        texts_df,
        encode_batch,
        "conv_id long, turn long, is_answer boolean, id_bytes binary",
    )
    tiebreakers = {
        "content": xxhash64("id_bytes"),
        "row_no": monotonically_increasing_id(),
    }
    return materialize(encoded_df.withColumns(tiebreakers))


def split_conversations(
    turns_df: DataFrame, encoder: TextEncoder, limits: SequenceLimits
) -> DataFrame:
    """Tokenize and split conversations into pieces for ``assign_to_sequences``, using ``conv_id`` as ``doc_id``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn ends with the encoder's end token, which is
    the only token for a null text. A conversation that fits in one sequence is not split. Longer ones are split before
    their turns are collected, so conversation size is unbounded. Duplicate turns are kept. When turn numbers tie,
    assistant turns sort last and a content hash breaks the remaining ties. Turns with a null id form a single
    conversation. Other columns are ignored. Empty input produces no pieces.
    """
    num_tokens = (length("id_bytes") / BYTES_PER_ID).cast("int")
    sort_keys = ["turn", "is_answer", "content", "row_no"]
    offsets_df = with_window_measures(
        _encode_turns(turns_df, encoder),
        ["conv_id"],
        sort_keys,
        {"before": sum_before(num_tokens)},
    )
    loss_mask = rpad(
        lit(b""), num_tokens, when(col("is_answer"), b"\x01").otherwise(b"\x00")
    )
    chunks_df = offsets_df.groupBy("conv_id", floor(col("before") / limits.tokens)).agg(
        F.min("before").alias("before"),
        sort_array(
            collect_list(struct("before", "id_bytes", loss_mask.alias("mask")))
        ).alias("turns"),
    )

    def concat_turns(field: str) -> Column:
        return aggregate(
            f"turns.{field}", lit(b""), lambda acc, x: concat(acc, x)
        ).alias(field)

    examples_df = chunks_df.select(
        struct("conv_id", "before").alias("doc_id"),
        concat_turns("id_bytes"),
        concat_turns("mask"),
    )
    conversation_columns = {
        "start": col("doc_id.before") + col("start"),
        "doc_id": col("doc_id.conv_id"),
    }
    return (
        split_examples(examples_df, limits, loss_mask="mask")
        .withColumns(conversation_columns)
        .drop("doc_tokens")
    )
