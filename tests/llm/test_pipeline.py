"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import pytest

import corpus_pipeline
from rxsieve.sources.folders import write_and_reload
from rxsieve.sources.versions import read_output
from tests.llm.building import (
    pack_token_ids,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    read_sample_rows,
    collect_texts,
)

FOOTER = "All rights of this made-up page reserved"
# The toxic text and IP address are synthetic test data.
TOXIC_TEXT = "you stupid worthless idiot, you pathetic moron and loser"
IP_ADDRESS = "203.0.113.45"


def run_stages(spark, df, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = write_and_reload(
            stage(spark, df, data_dir), f"{output_dir}/{name}"
        )
    return results


def test_stages_handle_edge_case_and_injected_rows(
    spark, larger_dir, tmp_path, word_ids
):
    long_text = make_random_text(30, 4000)
    injected_rows = [
        (20, f"{TOXIC_TEXT}\n{FOOTER}"),
        *(
            (doc_id, f"{make_random_text(doc_id, 30)}\n{FOOTER}")
            for doc_id in (17, 18, 19)
        ),
        (30, long_text),
        (31, f"{long_text.upper()} more"),
        (40, f"Write to {IP_ADDRESS} today"),
    ]
    results = run_stages(
        spark,
        make_documents_df(spark, make_edge_case_rows() + injected_rows),
        larger_dir,
        tmp_path,
    )
    non_toxic, without_boilerplate, deduplicated, pseudonymised = (
        collect_texts(df) for df in list(results.values())[:4]
    )

    assert non_toxic == sort_rows(make_edge_case_rows() + injected_rows[1:])
    assert without_boilerplate == [
        (doc_id, make_random_text(doc_id, 30) if doc_id in (17, 18) else text)
        for doc_id, text in non_toxic
    ]
    assert deduplicated == sort_rows(
        {
            row
            for row in without_boilerplate
            if row[0] not in (3, 4, 7, 31) and row != (None, None)
        }
    )
    ((doc_id, changed_text),) = set(pseudonymised) - set(deduplicated)
    assert (
        len(pseudonymised) == len(deduplicated)
        and doc_id == 40
        and IP_ADDRESS not in changed_text
    )

    packed_rows = results["packing"].collect()
    assert sum(chunk.length for chunk in packed_rows) == sum(
        len(word_ids(text)) + 1 for _, text in pseudonymised
    )
    assert [chunk.id_bytes for chunk in packed_rows if chunk.doc_id == 40] == [
        pack_token_ids([*word_ids(changed_text), 2])
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    assert stage(spark, make_documents_df(spark, []), sample_dir).collect() == []


def test_run_writes_each_stage_and_packs_remaining_documents(
    spark, sample_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        read_output(spark, str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    non_toxic, without_boilerplate, deduplicated, pseudonymised, packed = (
        {row.doc_id for row in df.collect()} for df in [*stage_dfs, packed_df]
    )
    assert (
        set(dict(read_sample_rows(sample_dir)))
        > non_toxic
        == without_boilerplate
        > deduplicated
        == pseudonymised
        == packed
    )
