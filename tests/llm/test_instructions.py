"""Tests that packing preserves conversations and applies loss to exactly the assistant turns. Test turns are synthetic."""

from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq

from rxsieve.llm import queries
from rxsieve.llm.packing import SequenceLimits
from rxsieve.sources.tables import create_literal_df
from tests.llm.building import pack_token_ids, make_random_text

TURNS_SCHEMA = "conv_id long, turn int, role string, text string, id_bytes string"


def assert_turns_intact(segments, turns, word_ids):
    """Assert that ``segments`` reproduce the token ids and loss masks of ``turns``, which must be in packing order."""
    actual = defaultdict(lambda: [b"", b""])
    expected = defaultdict(lambda: [b"", b""])
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.loss_tokens) == (
            len(actual[segment.conv_id][1]),
            sum(segment.loss_mask),
        )
        actual[segment.conv_id][0] += segment.id_bytes
        actual[segment.conv_id][1] += segment.loss_mask
    for conv_id, _, role, text, *_ in turns:
        token_ids = [*word_ids(text), queries.PACKING_END_ID]
        expected[conv_id][0] += pack_token_ids(token_ids)
        expected[conv_id][1] += bytes([role == "assistant"]) * len(token_ids)
    assert actual == expected


def max_sequence_counts(segments):
    """Return the maximum token, segment and loss-token counts across all sequences."""
    counts_by_sequence = defaultdict(lambda: np.zeros(3, int))
    for segment in segments:
        counts_by_sequence[segment.sequence_id] += (
            segment.length,
            1,
            segment.loss_tokens,
        )
    return np.max(list(counts_by_sequence.values()), axis=0)


def test_packs_sample_up_to_all_three_limits(spark, larger_dir, word_ids):
    turns = sorted(
        tuple(row.values())
        for row in pq.read_table(f"{larger_dir}/conversations.parquet").to_pylist()
    )
    segments = queries.packed_conversations(spark, larger_dir).collect()
    assert_turns_intact(segments, turns, word_ids)
    utilization = max_sequence_counts(segments) / astuple(queries.INSTRUCTION_LIMITS)
    assert 0.99 <= utilization.min() and utilization.max() <= 1


def test_packs_edge_case_turns_and_very_long_conversation(
    spark, scattered, tmp_path, word_ids
):
    turns = [
        *[(1, 0, "user", "hello", None)] * 2,
        (1, 0, "assistant", None, "x"),
        (1, None, None, "", "x"),
        (None, 0, "assistant", make_random_text(1, 500), "x"),
        *(
            (
                2,
                index,
                ("user", "assistant")[index % 2],
                make_random_text(index, 9),
                "x",
            )
            for index in range(600)
        ),
    ]
    for name, rows in (("odd", turns), ("empty", [])):
        create_literal_df(spark, rows[::-1], TURNS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/conversations.parquet"
        )
    segments = queries.packed_conversations(
        spark, f"{tmp_path}/odd", SequenceLimits(128, 4, 64)
    ).collect()
    assert_turns_intact(segments, turns, word_ids)
    assert all(max_sequence_counts(segments) <= (128, 4, 64))
    assert queries.packed_conversations(spark, f"{tmp_path}/empty").collect() == []
