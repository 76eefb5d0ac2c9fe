"""Tests for scoring with the join strategy used for large claim volumes."""

from rxsieve.operators.features import table
from rxsieve.plans.scoring import score_with_saved_models
from tests.comparing import assert_same_rows


def test_block_lookup_gives_same_scores_and_prunes_unused_columns(
    spark, odd_dir, monkeypatch
):
    expected = score_with_saved_models(spark, odd_dir).toArrow()
    input_columns = []
    original_lookup = table.lookup_in_blocks
    monkeypatch.setattr(table, "MIN_HASHED_ROWS", 0)
    monkeypatch.setattr(
        table,
        "lookup_in_blocks",
        lambda df, *args: input_columns.extend(df.columns)
        or original_lookup(df, *args),
    )
    assert_same_rows(score_with_saved_models(spark, odd_dir).toArrow(), expected)
    assert "drug_name" in input_columns and "diagnosis_desc" not in input_columns
