"""Round-trip CSV I/O that preserves leading zeros, surrounding whitespace, quotes, backslashes and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rxsieve.sources.schemas import TEXT, validate_schema

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. Nulls and empty strings both become empty fields."""
    df.write.options(
        **CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    *,
    allow_extra: bool = False,
) -> DataFrame:
    """Read CSV files with the declared schema, matching columns by name.

    A missing or unexpected column fails immediately. A value of the wrong type, or a file whose header differs
    from the others, fails the action that reads it.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, TEXT)
            for name in header
        ]
    )
    validate_schema(file_schema, schema, path, allow_extra=allow_extra)
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(file_schema).csv(path).select(schema.names)
