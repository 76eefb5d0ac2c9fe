"""Jobs that build and search a reusable index of scored claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rxsieve.operators.common.joins import union_all
from rxsieve.operators.investigate.archive import Archive
from rxsieve.plans.inputs import read_contributions, read_scored
from rxsieve.sources.tables import read_table
from rxsieve.sources.versions import (
    get_latest_version,
    open_job_output,
    require_latest_version,
)

# Example queries suggested on the search page.
EXAMPLE_TEXTS = ("CH0000000042", "ph00000007", "DR0000001", "VEK", "É", "42", "%")


def read_archive(spark: SparkSession, index_dir: str) -> Archive:
    """Load the latest completed version of the archive from ``index_dir``."""
    return Archive.load(spark, require_latest_version(spark, index_dir).folder)


def _write_archive(
    scored_claims: DataFrame,
    contributions: DataFrame | None,
    data_dir: str,
    index_dir: str | None,
) -> str:
    spark = scored_claims.sparkSession
    with open_job_output(spark, index_dir, "archive") as output:
        Archive.write(
            scored_claims,
            read_table(spark, data_dir, "prescribers"),
            contributions,
            output.folder,
        )
    return output.root


def index_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
    explanations_dir: str | None = None,
) -> DataFrame:
    """Index the scored claims and their explanations for search and drill-down, and return each table's row count.

    Other jobs take ``output_dir`` as their ``index_dir``. They read the previous index until this one is complete.
    """
    contributions = read_contributions(spark, data_dir, explanations_dir)
    index_dir = _write_archive(
        read_scored(spark, data_dir, scores_dir), contributions, data_dir, output_dir
    )
    return union_all(
        *(
            table.all_rows().agg(
                lit(name).alias("dataset"), count("*").alias("row_count")
            )
            for name, table in read_archive(spark, index_dir).tables.items()
        )
    )


def archive_search(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    texts: Sequence[str] = EXAMPLE_TEXTS,
    scores_dir: str | None = None,
) -> DataFrame:
    """Find claims by claim ID, or by a substring of a pharmacy ID or of a prescriber's ID, name or NPI.

    If ``index_dir`` has no complete index yet, the scored claims are indexed there first, without explanations.
    Subsequent searches read only the index.
    """
    if index_dir is None or get_latest_version(spark, index_dir) is None:
        index_dir = _write_archive(
            read_scored(spark, data_dir, scores_dir), None, data_dir, index_dir
        )
    return read_archive(spark, index_dir).search(texts)
