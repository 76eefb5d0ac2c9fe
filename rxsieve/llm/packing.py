"""Pack training examples into sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has limits on tokens, segments and loss tokens, which balances both attention cost and loss weight
across sequences on instruction data. The dot-product heuristic fills one sequence at a time, always choosing the
piece whose demand vector is best aligned with the remaining capacity.

Pieces are randomly assigned to fixed-size shards, and only their sizes are sent to the task that packs a shard.
The result depends only on the examples and the seed, not on row order or cluster size.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from rxsieve.functions.draws import DEFAULT_SEED, random_key
from rxsieve.llm.corpus import unique_column_name
from rxsieve.llm.tokenizing import BYTES_PER_ID
from rxsieve.operators.common.ordered import row_index, with_window_measures
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import materialize

PIECES_PER_SHARD = 4096

# Score pieces mostly by the direction of their demand vector, so small pieces are mixed in rather than left to the end.
# Among pieces with the same direction, the largest still scores highest.
SIZE_DISCOUNT = 0.9

# Exponent that controls how strongly the resource in highest remaining demand outweighs the others.
SCARCITY_POWER = 8


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


def _count_ones(mask: Column) -> Column:
    return F.length(replace(mask.cast("string"), lit("\x00")))


def split_examples(
    examples: DataFrame, limits: SequenceLimits, loss_mask: str | None = None
) -> DataFrame:
    """Split examples (``doc_id``, ``id_bytes``) into pieces that each fit a sequence, leaving intact those that fit.

    Each piece has ``doc_id``, ``start``, ``length``, ``loss_tokens``, ``doc_tokens`` and ``id_bytes``. ``loss_mask``
    names a binary column with one byte per token: 1 if the token contributes to the loss and 0 otherwise. If it is
    given, each piece gets its slice of the mask as ``loss_mask``. Tokens not covered by a mask contribute to the loss.
    Rows are split independently, even if ``doc_id`` is null or duplicated. Null or empty ``id_bytes`` produce no
    pieces, and other columns are ignored.
    """
    n_tokens = floor(F.length("id_bytes") / BYTES_PER_ID)
    masks = (
        [rpad(coalesce(loss_mask, lit(b"")), n_tokens, lit(b"\x01")).alias("mask")]
        if loss_mask
        else []
    )
    non_empty = examples.select(
        "doc_id", "id_bytes", n_tokens.alias("doc_tokens"), *masks
    ).filter("doc_tokens > 0")

    total, start = col("doc_tokens"), col("start")
    loss_tokens = _count_ones(col("mask")) if loss_mask else total
    step = when(loss_tokens <= limits.loss_tokens, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    pieces = non_empty.withColumn("step", step).withColumn(
        "start", explode(sequence(lit(0), total - 1, "step"))
    )

    length = least("step", total - start)
    piece_mask = substring("mask", start + 1, length)
    return pieces.select(
        "doc_id",
        start,
        length.alias("length"),
        (_count_ones(piece_mask) if loss_mask else length)
        .cast("long")
        .alias("loss_tokens"),
        total,
        substring("id_bytes", start * BYTES_PER_ID + 1, length * BYTES_PER_ID).alias(
            "id_bytes"
        ),
        *([piece_mask.alias("loss_mask")] if loss_mask else []),
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset in that bin, measured in the first resource.

    ``demands`` has one row per resource and one column per item. Each resource is weighted by how many bins the
    remaining items would fill with it. Ties are broken in favour of the earlier item.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "a piece exceeds the limits of a sequence; cut the examples under the same limits"
        )
    fractions = demands / capacity[:, None]
    directions = fractions / np.linalg.norm(fractions, axis=0) ** SIZE_DISCOUNT
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        free = capacity.copy()
        weights = (
            fractions.take(candidates, axis=1).sum(axis=1) ** SCARCITY_POWER / capacity
        )
        while len(candidates):
            best = candidates[
                ((free * weights) @ directions.take(candidates, axis=1)).argmax()
            ]
            bins[best], offsets[best] = bin_id, capacity[0] - free[0]
            free -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= free[:, None]).all(axis=0)
                & (candidates != best)
            ]
        bin_id += 1
    return bins, offsets


def assign_to_sequences(
    pieces: DataFrame,
    limits: SequenceLimits,
    pieces_per_shard: int = PIECES_PER_SHARD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each piece from ``split_examples`` a ``sequence_id`` and a token ``offset`` within that sequence.

    Pieces are laid out contiguously from offset 0. Every piece is assigned exactly once, including duplicates, and
    empty input returns no rows. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are
    preserved. Sequence ids are unique but not consecutive.
    """
    capacity = np.array(astuple(limits))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        lengths = shard["length"].to_numpy()
        bins, offsets = pack_bins(
            np.stack([lengths, np.ones_like(lengths), shard["loss_tokens"].to_numpy()]),
            capacity,
        )
        return pa.table(
            {
                "piece": shard["piece"],
                "sequence_id": shard["place"][0].as_py() + bins,
                "offset": offsets,
            }
        )

    id_col = unique_column_name(pieces, "piece")
    # Materialize the generated ids so they stay stable if a downstream task is retried.
    with_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    sort_key = random_key(
        seed, "packing", "doc_id", "start", "length", "loss_tokens"
    ).alias("draw")
    sizes = with_ids.select(
        col(id_col).alias("piece"), sort_key, "length", "loss_tokens"
    )
    assignments = (
        with_window_measures(sizes, [], ["draw", "piece"], {"place": row_index()})
        .withColumn("shard", floor(col("place") / pieces_per_shard))
        .repartition(get_shuffle_partitions(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "piece long, sequence_id long, offset long")
    )
    return with_ids.join(assignments.withColumnRenamed("piece", id_col), id_col).drop(
        id_col
    )


def assemble_sequences(
    assigned_pieces: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return ``doc_ids``, ``segment_lengths``, ``id_bytes`` and ``loss_mask`` for each ``sequence_id``.

    ``id_bytes`` and ``loss_mask`` are padded to the token limit, unless the sequence length is a power of two and
    therefore already hardware-friendly.
    """
    has_masks = "loss_mask" in assigned_pieces.columns
    mask = (
        col("loss_mask") if has_masks else rpad(lit(b""), col("length"), lit(b"\x01"))
    )
    piece_struct = struct(
        "offset", "doc_id", "length", "id_bytes", mask.alias("loss_mask")
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        limits.tokens
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{field}", lit(b""), lambda acc, part: concat(acc, part)
        )
        return rpad(concatenated, padded_length * len(padding), lit(padding)).alias(
            field
        )

    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("segment_lengths"),
        concat_and_pad("id_bytes", pad_id.to_bytes(BYTES_PER_ID, "little")),
        concat_and_pad("loss_mask", b"\x00"),
    )
