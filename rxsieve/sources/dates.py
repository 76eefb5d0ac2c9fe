"""Normalization of date columns that arrive as strings or timestamps.

The time of day is dropped, and instants are converted to their UTC date regardless of the session time zone.
"""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    raise_error,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import StructType, TimestampNTZType

from rxsieve.sources.schemas import DATE, LONG, TEXT, TIMESTAMP

# Spark has no type for the nanosecond timestamps that pandas writes. This setting reads them as longs.
NANOS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

MICROS_PER_DAY = 86_400 * 10**6

_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_LOCAL_DATETIME_PATTERN = rf"^\d{{4}}-\d\d-\d\d({_TIME_PATTERN})?$"
_INSTANT_PATTERN = rf"^\d{{4}}-\d\d-\d\d{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)$"

log = logging.getLogger(__name__)


def open_parquet(
    spark: SparkSession, reader: DataFrameReader, *paths: str
) -> DataFrame:
    """Call ``reader.parquet`` with support for nanosecond timestamps.

    Spark checks ``NANOS_SETTING`` on every scan, so once a file needs it, it stays enabled for the session.
    """
    try:
        return reader.parquet(*paths)
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
    log.warning(
        "%s has timestamps in nanoseconds, so %s is now on", paths[0], NANOS_SETTING
    )
    spark.conf.set(NANOS_SETTING, True)
    return reader.parquet(*paths)


def _epoch_to_utc_date(ticks: Column, ticks_per_day: int) -> Column:
    days = call_function(
        "div", ticks - pmod(ticks, lit(ticks_per_day)), lit(ticks_per_day)
    )
    return date_from_unix_date(days.cast("int"))


def _date_from_instant(instant: Column) -> Column:
    return _epoch_to_utc_date(unix_micros(instant), MICROS_PER_DAY)


def _date_from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date. Return null for 1969-1970, which suggests input in a coarser unit."""
    utc_date = _epoch_to_utc_date(nanos, 1000 * MICROS_PER_DAY)
    return when(~year(utc_date).isin(1969, 1970), utc_date)


def _date_from_string(text: Column) -> Column:
    local_date = when(
        text.rlike(_LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz").cast("date")
    )
    return local_date.when(
        text.rlike(_INSTANT_PATTERN), _date_from_instant(text.try_cast("timestamp_ltz"))
    )


def _require_valid_date(name: str, parsed_date: Column) -> Column:
    parse_error = raise_error(
        concat(lit(f"{name} is not a date: "), col(name).cast("string"))
    )
    return when(col(name).isNotNull(), coalesce(parsed_date, parse_error))


def with_declared_dates(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert the columns that ``schema`` declares as dates, raising an error on invalid values.

    Batch DataFrames are validated eagerly, even if the job never reads the column.
    """
    safe_converters = {
        TimestampNTZType(): lambda timestamp: timestamp.cast("date"),
        TIMESTAMP: _date_from_instant,
    }
    fallible_converters = {TEXT: _date_from_string}
    if df.sparkSession.conf.get(NANOS_SETTING) == "true":
        fallible_converters[LONG] = _date_from_nanos

    date_columns = {field.name for field in schema if field.dataType == DATE}
    source_types = {
        field.name: field.dataType for field in df.schema if field.name in date_columns
    }
    for name, data_type in source_types.items():
        if data_type in safe_converters:
            df = df.withColumn(name, safe_converters[data_type](col(name)))
        elif data_type in fallible_converters:
            df = df.withColumn(
                name,
                _require_valid_date(name, fallible_converters[data_type](col(name))),
            )
            if not df.isStreaming:
                df.agg(F.max(name)).collect()
    return df
