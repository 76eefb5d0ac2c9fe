"""Tests that byte-level BPE matches tiktoken's token ids and that decoding restores the original text."""

import hashlib
import zlib

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rxsieve.llm import byte_bpe, queries
from rxsieve.sources.tables import create_literal_df
from tests.llm.building import (
    pack_token_ids,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    find_plan_nodes,
    make_random_text,
    read_sample_rows,
    get_tokenizer_file,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(get_tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_split_and_merge_match_tiktoken(ranks, expected_ids):
    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.text("aab  e'sthT01\n\t.é漢😀\x1c\x85 ")
        | st.text(st.characters(max_codepoint=0x52F))
    )
    def assert_matches_tiktoken(text):
        words = regex.findall(byte_bpe.SPLIT_PATTERN, text)
        assert [
            token
            for word in words
            for token in byte_bpe.merge_word(word.encode(), ranks)
        ] == expected_ids(text)

    assert_matches_tiktoken()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    assert byte_bpe.merge_word(b"abc", ranks) == [ord("a"), 256]
    assert byte_bpe.merge_word(b"aaa", ranks) == [258, ord("a")]


@pytest.mark.parametrize("block_words", [50, byte_bpe.MAX_WORDS_PER_BLOCK])
def test_edge_case_rows_round_trip_independently(
    spark, scattered, ranks, expected_ids, block_words
):
    rows = [
        (doc_id, text and text[:30_000]) for doc_id, text in make_edge_case_rows()
    ] + [(n, "the the of") for n in range(40)]
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, rows), ranks, block_words=block_words
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, expected_ids(text), pack_token_ids(expected_ids(text)))
        for doc_id, text in rows
    )
    decoded_df = byte_bpe.decode(encoded_df.drop("id_bytes"), ranks)
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_text_longer_than_one_batch_round_trips(spark, ranks, expected_ids):
    rows = [(1, "before"), (2, make_random_text(1, 150_000)), (3, "after")]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, rows).coalesce(1), ranks), ranks
    )
    expected = [
        (doc_id, pack_token_ids(expected_ids(text)), text.encode())
        for doc_id, text in rows
    ]
    assert sort_rows(decoded_df.collect()) == expected


def test_each_distinct_word_is_merged_once(spark, scattered, ranks, monkeypatch):
    merge_count = spark.sparkContext.accumulator(0)

    def fake_merge_word(word, _ranks):
        merge_count.add(1)
        return [zlib.crc32(word) % 256]

    monkeypatch.setattr(byte_bpe, "merge_word", fake_merge_word)
    rows = [(n, make_random_text(n, 100, vocabulary=300)) for n in range(30)]
    byte_bpe.encode(make_documents_df(spark, rows), ranks, block_words=200).collect()
    assert merge_count.value == len(
        {
            word
            for _, text in rows
            for word in regex.findall(byte_bpe.SPLIT_PATTERN, text)
        }
    )


def test_decode_preserves_other_columns_without_shuffle(spark, ranks):
    rows = [
        ("a", 1, "x", [ranks[b"h"], ranks[b"i"]], 7),
        ("b", None, None, None, 8),
        ("c", 3, "z", [], 9),
    ]
    encoded_df = create_literal_df(
        spark, rows, "row string, id int, token string, ids array<int>, decoded int"
    )
    decoded_df = byte_bpe.decode(encoded_df, ranks)
    assert find_plan_nodes(decoded_df, "Exchange") == []
    assert sort_rows(decoded_df.collect()) == [
        ("a", 1, "x", b"hi"),
        ("b", None, None, b""),
        ("c", 3, "z", b""),
    ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, ranks):
    with pytest.raises(Exception, match="the vocabulary has no id 999999"):
        byte_bpe.decode(
            create_literal_df(spark, [([5, 999_999],)], "ids array<int>"), ranks
        ).collect()
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.encode(make_documents_df(spark, []), {b"a": 0})


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_job_returns_token_count_and_hashes_per_document(
    spark, sample_dir, expected_ids
):
    def compute_expected_summary(text):
        token_ids = expected_ids(text)
        return (
            len(token_ids),
            hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    actual = queries.byte_bpe_round_trip(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_expected_summary(text))
        for doc_id, text in read_sample_rows(sample_dir)
    )
