"""Tests that the corpus jobs expressible in SQL match their reference SQL definitions."""

import duckdb
import pytest

from rxsieve.llm import queries
from rxsieve.llm.definitions import get_sql_definition
from tests.comparing import assert_same_rows

JOBS_WITH_REFERENCE_SQL = [
    queries.deduplicated_lines,
    queries.nearest_embeddings,
    queries.jaccard_groups,
    queries.resampled_documents,
    queries.filter_interactions,
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, larger_dir, job):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "labels", "benchmark"):
            conn.read_parquet(f"{larger_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(get_sql_definition(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, larger_dir).toArrow(), expected)
