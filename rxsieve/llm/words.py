"""Vectorized word tokenization of text batches within a task, without creating a Python object per word."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxsieve.llm.batches import lengths_to_offsets
from rxsieve.llm.corpus import ASCII_WHITESPACE

# An odd number near 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length use vectorized hashing, eight bytes at a time. The rare longer ones are hashed individually.
MAX_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes = b"") -> bytes:
    """Build a translation table for ``split_words`` that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's offset into a flat array of all words, and that array. ``texts`` must not contain nulls."""
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(
        data.to_pybytes().translate(translation_table) if data else b""
    )
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, translated], offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.not_equal(tokens.values, "")
    return lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ], tokens.values.filter(is_word)


def hash_strings(values: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
    """Return the unsigned hash of each string's UTF-8 bytes, calling ``hash_fn`` once per distinct string."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    return (values ^ values >> np.uint64(32)) * HASH_MULTIPLIER


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on whitespace, then return each text's word offset and a 64-bit hash per word."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(
        build_translation_table(ASCII_WHITESPACE.encode())
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(lengths.view(np.uint64))
    pending = slice(None)
    for offset in range(0, MAX_SHORT_WORD_BYTES, 8):
        chunk = (
            uint64_windows[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending] + chunk))
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return (
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
        hashes,
    )
