"""Helpers for comparing Spark results with their reference SQL and collecting execution metrics."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rxsieve.definitions import get_sql_definition
from rxsieve.sources.schemas import TABLES

# Ensemble scores are rounded to nine decimals, so a last-bit floating-point error can shift a score by 1e-9.
ABSOLUTE_TOLERANCE = 1.01e-9
RELATIVE_TOLERANCE = 1e-11


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of ``query_name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(get_sql_definition(query_name)).to_arrow_table()


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    """Convert list columns to strings, since Arrow cannot sort by lists."""
    columns = (
        (
            pa.array(map(repr, column.to_pylist()), pa.large_string())
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    )
    return pa.table(list(columns), table.column_names)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = _stringify_list_columns(actual), _stringify_list_columns(
        expected
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        actual_values = actual[name].drop_null().to_numpy()
        expected_values = expected[name].drop_null().to_numpy()
        if name in double_columns:
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the output of the SQL definition of ``query_name``."""
    assert_same_rows(result_df.toArrow(), run_reference_sql(query_name, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_recent_stages() -> dict[int, object]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        recent_stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(300)
        )
        return {
            (stage := recent_stages.apply(index)).stageId(): stage
            for index in range(recent_stages.size())
        }

    baseline_stage_id = max(get_recent_stages(), default=-1)
    action()
    stages_by_id = get_recent_stages()
    assert min(stages_by_id) <= baseline_stage_id + 1
    return [
        stage
        for stage_id, stage in stages_by_id.items()
        if stage_id > baseline_stage_id
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark stages read from files."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and return the total shuffle rows and bytes written by its Spark stages."""
    writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in _capture_stages(spark, action)
    ]
    return ShuffleMetrics(*map(sum, zip(*writes, strict=True)))
