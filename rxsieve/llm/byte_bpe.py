"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019) that encodes each distinct word of a corpus once.

1. Texts are pre-tokenized into words, the matches of the split pattern. Each block of documents records the word
   at every position and lists its distinct words once, so even the most frequent word does not become a hot key.
2. The words are hash-partitioned into buckets. Each task encodes the distinct words of its bucket once, and
   returns the token ids for every block's word list.
3. The encoded words are joined back to their block, where the token ids are reassembled in document order.

Positions and word lists are shuffled as compressed arrays, because one row per word would be many times the size
of the text.
"""

import base64
import heapq
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_first, col
from pyspark.sql.pandas.types import from_arrow_schema

from rxsieve.llm.batches import (
    Batches,
    iter_chunk_ranges,
    pack_token_ids,
    limit_arrow_batch_size,
    lists_of,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.llm.corpus import select_ids_and_texts
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import materialize

# Matches contractions; runs of letters, digits or other symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A block is flushed once it reaches either limit.
MAX_WORDS_PER_BLOCK = 6_000_000
MAX_DISTINCT_WORDS_PER_BLOCK = 600_000

# LRU cache size per bucket. Evicted words are encoded again if they reappear.
MAX_CACHED_WORDS = 1_000_000

MAX_VOCABULARY_SIZE = 1_000_000
WORDS_PER_BATCH = 100_000

# Positions are compressed in chunks of at most this size, because compression needs several times their memory.
POSITIONS_PER_RUN = 2_000_000

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_BYTE_SHIFTS = (24, 16, 8, 0)

# A prime larger than any partition id, so block ids are unique and the modulo distributes blocks round-robin.
_BLOCK_ID_STEP = 2**31 - 1

# A block is stored as one layout row with a null bucket, plus one word list row per bucket.
_LAYOUT_FIELDS = {
    "doc_ids": pa.list_(pa.int64()),
    "word_counts": pa.list_(pa.int64()),
    "positions": pa.list_(pa.binary()),
    "word_buckets": pa.binary(),
}
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int32(), "words": pa.binary(), **_LAYOUT_FIELDS}
)
_ENCODED_WORDS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary file with one base64 token and its rank per line. Ranks are both merge order and token ids."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _validate_vocabulary(ranks: Ranks) -> None:
    if len(ranks) > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"the vocabulary goes to every task, and may have at most {MAX_VOCABULARY_SIZE} tokens"
        )
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by merging adjacent parts until no pair forms a token.

    The lowest rank is merged first, and ties go to the leftmost pair. Runs in O(n log n).
    """
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    # Linked list indexed by each part's start offset: its end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _compress(numbers: np.ndarray) -> bytes:
    """Compress integers as byte planes, most significant first.

    Each plane is ordered by the planes above it, which groups similar values together.
    """
    values = numbers.astype(np.uint32, copy=False)
    planes = []
    for shift in _BYTE_SHIFTS:
        if planes:
            values = values[np.argsort(planes[-1], kind="stable")]
        planes.append((values >> shift).astype(np.uint8))
    return zstandard.compress(np.concatenate(planes), level=1)


def _decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        len(_BYTE_SHIFTS), -1
    )
    values = planes[-1].astype(np.uint32)
    for plane, shift in zip(planes[-2::-1], _BYTE_SHIFTS[-2::-1], strict=True):
        values[np.argsort(plane, kind="stable")] = values.copy()
        values |= plane.astype(np.uint32) << shift
    return values


class _WordBlock:
    """A block of dictionary-encoded documents. Each position holds a word index, assigned in first-seen order."""

    def __init__(self) -> None:
        self.doc_ids = []
        self.word_counts = []
        self.positions = array("I")
        self.numbers = defaultdict(count().__next__)

    def add(self, doc_id: int | None, words: list[str]) -> None:
        self.doc_ids.append(doc_id)
        self.word_counts.append(len(words))
        self.positions.extend(map(self.numbers.__getitem__, words))

    def rows(self, block: int, buckets: int) -> pa.RecordBatch:
        word_buckets = []
        words_by_bucket = defaultdict(list)
        for word in map(str.encode, self.numbers):
            word_buckets.append(bucket := zlib.crc32(word) % buckets)
            words_by_bucket[bucket].append(word)
        chunks = np.array_split(
            np.frombuffer(self.positions, np.uint32),
            len(self.positions) // POSITIONS_PER_RUN + 1,
        )
        layout = {
            "block": block,
            "doc_ids": self.doc_ids,
            "word_counts": self.word_counts,
            "positions": list(map(_compress, chunks)),
            "word_buckets": _compress(np.array(word_buckets)),
        }
        word_lists = (
            {
                "block": block,
                "bucket": bucket,
                "words": zstandard.compress(_SEPARATOR.join(words)),
            }
            for bucket, words in words_by_bucket.items()
        )
        return pa.RecordBatch.from_pylist([layout, *word_lists], _BLOCK_SCHEMA)


def _split_into_blocks(
    batches: Batches, pattern: str, buckets: int, block_words: int
) -> Batches:
    split_words = partial(regex.compile(pattern).findall, concurrent=False)
    block_ids = count(TaskContext.get().partitionId(), _BLOCK_ID_STEP)
    block = _WordBlock()
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            block.add(doc_id, split_words(text.as_py()))
            if (
                len(block.positions) + len(block.doc_ids) >= block_words
                or len(block.numbers) >= MAX_DISTINCT_WORDS_PER_BLOCK
            ):
                yield block.rows(next(block_ids), buckets)
                block = _WordBlock()
    if block.doc_ids:
        yield block.rows(next(block_ids), buckets)


def _encode_word_list(word_list: dict, encode_word: Callable[[bytes], bytes]) -> dict:
    encoded_words = list(
        map(encode_word, zstandard.decompress(word_list["words"]).split(_SEPARATOR))
    )
    id_counts = np.fromiter(map(len, encoded_words), np.uint32) // 4
    ids = np.frombuffer(b"".join(encoded_words), np.uint32)
    return {**word_list, "id_counts": _compress(id_counts), "ids": _compress(ids)}


def _encode_bucket(batches: Batches, ranks: Ranks) -> Batches:
    encode_word = lru_cache(MAX_CACHED_WORDS)(
        lambda word: array("I", merge_word(word, ranks)).tobytes()
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                _encode_word_list(word_list, encode_word)
                for word_list in batch.to_pylist()
            ],
            _ENCODED_WORDS_SCHEMA,
        )


def _reassemble_documents(batches: Batches) -> Batches:
    """Rebuild each block's documents from its layout row, followed by its encoded word lists in bucket order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, (layout, *encoded_rows) in groupby(rows, itemgetter("block")):
        id_counts, ids = (
            np.concatenate(
                [
                    np.empty(0, np.uint32),
                    *(_decompress(encoded_row[name]) for encoded_row in encoded_rows),
                ]
            )
            for name in ("id_counts", "ids")
        )
        bucket_order = np.argsort(_decompress(layout["word_buckets"]), kind="stable")
        ids_by_word = lists_of(lengths_to_offsets(id_counts), ids.view(np.int32)).take(
            np.argsort(bucket_order)
        )
        positions = np.concatenate(list(map(_decompress, layout["positions"])))
        word_offsets = lengths_to_offsets(layout["word_counts"])
        for start, end in iter_chunk_ranges(word_offsets, WORDS_PER_BATCH):
            chunk_ids = ids_by_word.take(
                positions[word_offsets[start] : word_offsets[end]]
            )
            offsets = chunk_ids.offsets.to_numpy()[
                word_offsets[start : end + 1] - word_offsets[start]
            ].astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(layout["doc_ids"][start:end], pa.int64()),
                    "ids": lists_of(offsets, chunk_ids.values),
                    "id_bytes": pack_token_ids(offsets, chunk_ids.values.to_numpy()),
                }
            )


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_words: int = MAX_WORDS_PER_BLOCK,
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, the token ``ids``, and ``id_bytes`` for packing.

    No special tokens are added, and null or empty text produces no ids. Each row is encoded independently, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces empty output. ``pattern`` must
    not contain capturing groups.
    """
    _validate_vocabulary(ranks)
    spark = documents.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    split_func = partial(
        _split_into_blocks,
        pattern=pattern,
        buckets=num_partitions,
        block_words=block_words,
    )
    # Materialize so that a block's layout and word lists stay consistent even if a retried task gets reordered input.
    blocks_df = materialize(
        map_arrow_partitions(
            select_ids_and_texts(documents),
            split_func,
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )

    word_lists_df = blocks_df.where(col("bucket").isNotNull()).select(
        "block", "bucket", "words"
    )
    bucketed_df = word_lists_df.repartitionById(num_partitions, "bucket")
    encoded_df = map_arrow_partitions(
        bucketed_df,
        lambda batches: _encode_bucket(batches, broadcast_ranks.value),
        from_arrow_schema(_ENCODED_WORDS_SCHEMA),
    )

    layouts_df = blocks_df.where(col("bucket").isNull()).select(
        "block", *_LAYOUT_FIELDS
    )
    partition_id = (col("block") % num_partitions).cast("int")
    combined_df = layouts_df.unionByName(
        encoded_df, allowMissingColumns=True
    ).repartitionById(num_partitions, partition_id)
    sorted_df = combined_df.sortWithinPartitions("block", asc_nulls_first("bucket"))
    return map_arrow_partitions(
        sorted_df, _reassemble_documents, "doc_id long, ids array<int>, id_bytes binary"
    )


def _join_token_bytes(id_lists: pa.ListArray, vocab: pa.RecordBatch) -> pa.BinaryArray:
    ids = id_lists.flatten()
    vocab_indices = pc.index_in(ids, value_set=vocab["id"])
    if vocab_indices.null_count:
        raise ValueError(
            f"the vocabulary has no id {ids.filter(vocab_indices.is_null())[0]}"
        )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(lists_of(offsets, vocab["token"].take(vocab_indices)), b"")


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column containing the corresponding bytes.

    Each task hash-joins its ids to the broadcast vocabulary, which preserves token order and avoids a shuffle.
    Null or empty ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    _validate_vocabulary(ranks)
    limit_arrow_batch_size(encoded_df.sparkSession)
    vocab = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocab)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, broadcast_vocab.value)

    return encoded_df.withColumn(
        "decoded", decode_ids(col("ids").cast("array<int>"))
    ).drop("ids")
