"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has the following little-endian layout:

    base (4 bytes), bit width, exception count, high bytes per exception (1 byte each)
    the low ``width`` bits of each value's delta from the base
    per exception: its index in the block (1 byte) and its remaining high bits

The base is the block's minimum. The bit width covers a percentile of the deltas, so a few outliers do not increase
the width of the whole block.
"""

import math

import numpy as np

BLOCK_SIZE = 128
WIDTH_PERCENTILE = 90

HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _byte_ranges(starts: np.ndarray, size: int) -> np.ndarray:
    """Return one row of ``size`` consecutive byte offsets for each start offset."""
    return starts[:, None] + np.arange(size)


def _packed_size(width: np.ndarray | int) -> np.ndarray:
    return np.int64(BLOCK_SIZE // 8) * width


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, byte offset and number of high bytes of every exception, in order."""
    counts = headers["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    entry_indices = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    high_bytes = headers["high_bytes"][block_ids]
    exception_list_starts = (
        starts + HEADER_DTYPE.itemsize + _packed_size(headers["width"])
    )
    return (
        block_ids,
        exception_list_starts[block_ids] + entry_indices * (1 + high_bytes),
        high_bytes,
    )


def encode_blocks(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's start offset. The last block is padded with its last value."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])
    high = deltas >> headers["width"][:, None].astype(np.uint32)
    outliers = np.flatnonzero(high > 0)
    headers["exceptions"] = np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(high.max(axis=1)) + 7) // 8

    exception_list_sizes = headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )
    block_sizes = (
        HEADER_DTYPE.itemsize + _packed_size(headers["width"]) + exception_list_sizes
    )
    starts = np.cumsum(block_sizes) - block_sizes
    data = np.zeros(block_sizes.sum(), np.uint8)
    data[_byte_ranges(starts, HEADER_DTYPE.itemsize)] = headers.view(np.uint8).reshape(
        -1, HEADER_DTYPE.itemsize
    )

    for width in np.unique(headers["width"]).tolist():
        has_width = headers["width"] == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        byte_offsets = _byte_ranges(
            starts[has_width] + HEADER_DTYPE.itemsize, _packed_size(width)
        )
        data[byte_offsets.ravel()] = np.packbits(bits.ravel(), bitorder="little")

    _, entry_starts, high_bytes = _locate_exceptions(headers, starts)
    data[entry_starts] = outliers % BLOCK_SIZE
    is_stored = np.arange(4) < high_bytes[:, None]
    data[_byte_ranges(entry_starts + 1, 4)[is_stored]] = (
        high.ravel()[outliers].view(np.uint8).reshape(-1, 4)[is_stored]
    )
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts``, which may select any subset of the blocks in ``data``."""
    headers = (
        data[_byte_ranges(starts, HEADER_DTYPE.itemsize)].view(HEADER_DTYPE).ravel()
    )
    deltas = np.empty((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(headers["width"]).tolist():
        has_width = headers["width"] == width
        packed = data[
            _byte_ranges(starts[has_width] + HEADER_DTYPE.itemsize, _packed_size(width))
        ]
        bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(
            len(bits), width
        )
        deltas[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_ids, entry_starts, high_bytes = _locate_exceptions(headers, starts)
    is_stored = np.arange(4) < high_bytes[:, None]
    high = np.zeros((len(entry_starts), 4), np.uint8)
    high[is_stored] = data[_byte_ranges(entry_starts + 1, 4)[is_stored]]
    deltas[block_ids, data[entry_starts]] |= (
        high.view("<u4").ravel() << headers["width"][block_ids]
    )
    return (deltas + headers["base"][:, None]).ravel()
