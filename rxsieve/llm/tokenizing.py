"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Token ids are passed between operators as ``id_bytes``: little-endian unsigned 32-bit integers packed into one binary
value. Spark can slice, concatenate and checksum it without processing individual ids, and a data loader can read it
with ``numpy.frombuffer``.
"""

import re
from array import array
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rxsieve.llm.batches import pack_token_ids, lists_of, map_batches
from rxsieve.llm.corpus import select_ids_and_texts

BYTES_PER_ID = 4
MAX_CACHE_BYTES = 64 << 20

# Non-combining Latin, Greek and Cyrillic letters, and the punctuation that commonly follows a word.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
TRAILING_PUNCTUATION = ".,;:!?"

_PROBE_TEXT = " It's  one\ttext,\r\nwith 12 345 words.\n\nAnd\x0bmore\x0cof them! "

EncodeFn = Callable[[str], list[int]]


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a text word by word gives the same token ids as encoding it whole."""
    per_word_ids = [
        token_id
        for word in _PROBE_TEXT.split()
        for token_id in _encode_with_tokenizer(tokenizer, word)
    ]
    return _encode_with_tokenizer(tokenizer, _PROBE_TEXT) == per_word_ids


def _build_normalisation_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each plain letter to its normalised form, skipping letters that do not yield exactly one pre-token."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pieces_by_letter = {
        letter: pre_tokenize(normalise(letter)) for letter in PLAIN_LETTERS
    }
    return {
        letter: pieces[0][0]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }


def _make_word_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Return a function that encodes a single word.

    Words of plain letters take a much faster path: they are normalised by table lookup and passed directly to the
    model. It is enabled only if it matches the full tokenizer on every letter, punctuation mark and added token.
    """
    encode_full = partial(_encode_with_tokenizer, tokenizer)
    normalisation_map = _build_normalisation_map(tokenizer)
    model = tokenizer.model
    if not normalisation_map:
        return encode_full
    letters = "".join(normalisation_map)
    translation_table = str.maketrans(normalisation_map)
    match_plain_word = re.compile(
        f"([{letters}]+)([{TRAILING_PUNCTUATION}]?)"
    ).fullmatch
    punctuation_ids = {mark: encode_full(mark) for mark in ("", *TRAILING_PUNCTUATION)}

    def encode_fast(word: str) -> list[int]:
        if match := match_plain_word(word):
            return [
                token.id
                for token in model.tokenize(match[1].translate(translation_table))
            ] + punctuation_ids[match[2]]
        return encode_full(word)

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = (
        letters,
        *(f"a{suffix}" for suffix in (*letters, *TRAILING_PUNCTUATION, *added_tokens)),
    )
    return (
        encode_fast
        if all(encode_fast(probe) == encode_full(probe) for probe in probes)
        else encode_full
    )


def _encode_strings(strings: pa.Array, encode_fn: EncodeFn) -> pa.ListArray:
    token_ids, offsets = array("I"), [0]
    for string in strings.to_numpy(zero_copy_only=False):
        token_ids.fromlist(encode_fn(string))
        offsets.append(len(token_ids))
    return lists_of(np.array(offsets), np.frombuffer(token_ids, np.uint32))


class _Memo(NamedTuple):
    """A per-worker cache of words and their token ids, with the function that encodes cache misses."""

    ids_of: EncodeFn
    words: pa.StringArray = pa.array([], pa.string())
    ids: pa.ListArray = pa.array([], pa.list_(pa.uint32()))

    def covering(self, words: pa.StringArray) -> tuple["_Memo", np.ndarray]:
        """Return a cache extended with the given distinct words, and each word's index in it."""
        hit_positions = pc.index_in(self.words, value_set=words)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[hit_positions.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_positions.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays(
            [self.ids, _encode_strings(new_words, self.ids_of)]
        )
        return (
            _Memo(self.ids_of, pa.concat_arrays([self.words, new_words]), token_ids),
            cache_indices,
        )


class TextEncoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    The tokenizer at ``path`` is loaded on the driver and broadcast to the executors. If it ignores whitespace,
    each worker caches the token ids of the words it has seen, up to ``MAX_CACHE_BYTES``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self._by_words = _ignores_whitespace(tokenizer)
        # Workers reuse broadcast values across tasks, so a cache stored in this dict persists between tasks too.
        self._state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``n`` texts inside a task, returning ``n + 1`` offsets and the flattened token ids."""
        if self._by_words:
            offsets, token_ids = self._encode_by_words(texts)
        else:
            encoded = _encode_strings(
                texts, partial(_encode_with_tokenizer, self._state.value["tokenizer"])
            )
            offsets = encoded.offsets.to_numpy()
            token_ids = encoded.values.to_numpy()
        return offsets + np.arange(len(offsets)), np.insert(
            token_ids, offsets[1:], self.end_id
        )

    def _encode_by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        state = self._state.value
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        cache, cache_indices = (
            state.get("memo") or _Memo(_make_word_encoder(state["tokenizer"]))
        ).covering(dict_array.dictionary)
        if cache.words.nbytes + cache.ids.nbytes <= MAX_CACHE_BYTES:
            state["memo"] = cache
        encoded = cache.ids.take(cache_indices).take(dict_array.indices)
        return (
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
            encoded.values.to_numpy(),
        )


def tokenize(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each row's ``doc_id`` and ``id_bytes``. A null text is treated as empty and yields only the end token."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "id_bytes": pack_token_ids(*encoder.encode(batch["text"])),
            }
        )

    return map_batches(
        select_ids_and_texts(documents), encode, "doc_id long, id_bytes binary"
    )
