"""Tests that service dates load consistently from date, string and timestamp columns."""

from datetime import UTC, datetime, time, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from rxsieve.sources.dates import NANOS_SETTING
from rxsieve.sources.schemas import CLAIMS, SchemaError
from rxsieve.sources.tables import read_table
from rxsieve.streaming.refills import stream_early_refills
from tests.building import make_claim, write_tables

ROWS = [
    make_claim("A", -1),
    make_claim("B", 0),
    make_claim("C", 22),
    make_claim("D", -30_000),
]
TABLE = pa.Table.from_pylist(ROWS, to_arrow_schema(CLAIMS))
NAIVE_DATETIMES = [
    datetime.combine(row["service_date"], time_of_day)
    for row, time_of_day in zip(ROWS, [time.min, time.max] * 2, strict=True)
]
UTC_DATETIMES = [dt.replace(tzinfo=UTC) for dt in NAIVE_DATETIMES]

DATE_ENCODINGS = {
    "text": pa.array([str(dt.date()) for dt in NAIVE_DATETIMES]),
    "text with a time": pa.array([str(dt) for dt in NAIVE_DATETIMES]),
    "text with an offset": pa.array(
        [
            dt.astimezone(timezone(timedelta(hours=-5))).isoformat()
            for dt in UTC_DATETIMES
        ]
    ),
    "clock reading": pa.array(NAIVE_DATETIMES, pa.timestamp("us")),
    "instant": pa.array(UTC_DATETIMES, pa.timestamp("us", "UTC")),
    "nanoseconds": pa.array(NAIVE_DATETIMES, pa.timestamp("ns")),
}


def write_data_folder(data_dir, service_dates):
    write_tables(data_dir, {"drug_reference": []})
    pq.write_table(
        TABLE.set_column(1, "service_date", service_dates), data_dir / "claims.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "text", ["2025-02-30", "2025", "", "06/01/2025", "2025-01-06 25:00"]
)
def test_invalid_date_fails_batch_read(spark, tmp_path, text):
    with pytest.raises(Exception, match="service_date is not a date"):
        read_table(
            spark,
            write_data_folder(tmp_path, pa.array(["2025-01-06"] * 3 + [text])),
            "claims",
        )


def test_invalid_date_fails_streaming_query(spark, tmp_path):
    with pytest.raises(Exception, match="service_date is not a date"):
        stream_early_refills(spark, write_data_folder(tmp_path, pa.array(["soon"] * 4)))


def test_integer_dates_are_rejected(spark, tmp_path, configure):
    data_dir = write_data_folder(tmp_path, pa.array([20250106] * 4))
    with pytest.raises(SchemaError, match="service_date is bigint"):
        read_table(spark, data_dir, "claims")
    configure({NANOS_SETTING: "true"})
    with pytest.raises(Exception, match="service_date is not a date"):
        read_table(spark, data_dir, "claims")
