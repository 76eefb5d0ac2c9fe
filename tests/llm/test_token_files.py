"""Round-trip tests for token files, covering full reads and range reads."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxsieve.llm import queries, token_files
from rxsieve.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from rxsieve.llm.tokenizing import TextEncoder
from rxsieve.sources.folders import read_json
from tests.llm.building import (
    pack_token_ids,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    get_tokenizer_file,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, get_tokenizer_file(queries.WORD_TOKENIZER_FILE), end_id=1)


def test_encoded_block_contains_base_packed_bits_and_exception_list():
    values = np.array([1000, 1001, 1002, 1003] * 32)
    values[5] = 1000 + (300 << 2) + 1
    data, offsets = encode_blocks(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    low_bits = bytes([0b11100100] * 32)
    assert data.tobytes() == header + low_bits + bytes([5]) + (300).to_bytes(
        2, "little"
    )
    assert offsets.tolist() == [0]


def test_patching_outliers_compresses_better_than_full_bit_width():
    rng = np.random.default_rng(0)
    values = np.where(rng.random(10_000) < 0.03, 2**30, rng.integers(64, size=10_000))
    assert (
        len(encode_blocks(values)[0])
        < len(encode_blocks(values, percentile=100)[0]) / 3
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0.1, 50, 90, 100]),
    st.randoms(),
)
def test_values_round_trip_from_any_block_offset(
    count, typical_bits, outlier_bits, percentile, rng
):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    values = np_rng.integers(
        2 ** np.where(np_rng.random(count) < 0.08, outlier_bits, typical_bits)
    )
    data, offsets = encode_blocks(values, percentile)
    assert decode_blocks(data, offsets)[:count].tolist() == values.tolist()
    tail = values[2 * BLOCK_SIZE :]
    assert decode_blocks(data, offsets[2:])[: len(tail)].tolist() == tail.tolist()


def test_edge_case_rows_round_trip_in_id_order_and_support_range_reads(
    spark, scattered, encoder, word_ids, tmp_path
):
    rows = (
        make_edge_case_rows()
        + [(100 - n, make_random_text(n, n)) for n in range(60)]
        + [(30, "a copy")] * 60
    )
    token_files.write_token_files(
        make_documents_df(spark, rows), encoder, str(tmp_path)
    )
    stored_rows = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )

    expected = sort_rows(
        (doc_id, pack_token_ids([*word_ids(text), 1])) for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.id_bytes) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *(doc_id for doc_id, _ in expected[:-2]),
    ]
    *offsets, total_tokens = accumulate(
        (row.n_tokens for row in stored_rows), initial=0
    )
    assert [row.start for row in stored_rows] == offsets
    manifest = read_json(spark, f"{tmp_path}/manifest.json")
    assert manifest["n_tokens"] == total_tokens and len(manifest["part_starts"]) > 3

    stream = b"".join(row.id_bytes for row in stored_rows)
    for start, end in [
        (0, 1),
        (70_001, 70_300),
        (total_tokens - 5000, total_tokens + 9),
        (9, 9),
        (total_tokens, total_tokens + 1),
    ]:
        chunks = sorted(
            token_files.read_token_range(spark, str(tmp_path), start, end).collect()
        )
        assert (
            b"".join(chunk.id_bytes for chunk in chunks) == stream[4 * start : 4 * end]
        )


def test_empty_input_writes_empty_stream_and_overwrite_raises(spark, encoder, tmp_path):
    token_files.write_token_files(make_documents_df(spark, []), encoder, str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(
            make_documents_df(spark, [(1, "new")]), encoder, str(tmp_path)
        )


def test_job_round_trips_all_sample_documents(spark, sample_dir, word_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        token_ids = [*word_ids(text), 1]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )
