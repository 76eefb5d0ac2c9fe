"""Versioned job outputs with atomic commits.

Every run writes a new numbered directory under the output path and commits it with a manifest. Readers use
the latest committed version, so they never see an incomplete run and get a consistent snapshot across tables.
Nothing is deleted: retention of older versions is left to the owner.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxsieve.sources.folders import (
    COMPRESSION,
    exists,
    list_names,
    unique_folder_path,
    read_json,
    try_create_marker,
    scratch_scope,
    write_json_atomic,
)

MANIFEST = "_manifest.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The output directory of one run under ``root``. ``notes`` holds the metadata stored in its manifest."""

    root: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The directory containing all of this version's files."""
        return f"{self.root}/v{self.number:06d}"

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name`` in this version."""
        return f"{self.folder}/{name}"

    def store_partitioned(
        self, df: DataFrame, name: str, **partitions: Column
    ) -> DataFrame:
        """Write a table partitioned by ``partitions`` and read it back with the original columns of ``df``."""
        df.withColumns(partitions).write.partitionBy(*partitions).parquet(
            self.path(name), compression=COMPRESSION
        )
        self.notes.setdefault("schemas", {})[name] = df.schema.toDDL()
        return self.read(df.sparkSession, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table ``name`` from this version."""
        if name not in self.notes.get("schemas", {}):
            return spark.read.parquet(self.path(name))
        schema = StructType.fromDDL(self.notes["schemas"][name])
        return spark.read.schema(schema).parquet(self.path(name)).select(schema.names)


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """List all versions under ``root``, committed or not, oldest first. Manifests are not loaded."""
    numbers = sorted(
        int(name[1:])
        for name in list_names(spark, root)
        if re.fullmatch(r"v\d{6,}", name)
    )
    return [Version(root, number) for number in numbers]


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    for version in reversed(list_versions(spark, root)):
        if exists(spark, version.path(MANIFEST)):
            return replace(version, notes=read_json(spark, version.path(MANIFEST)))
    return None


def require_latest_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = get_latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no finished run under {root}")
    return version


@contextmanager
def new_version(
    spark: SparkSession, root: str, after: Version | None = None
) -> Iterator[Version]:
    """Yield an empty version and commit it if the block exits without an error.

    Scratch tables created inside the block are removed on exit. Pass the current version as ``after`` to avoid
    listing the directory.
    """
    last_number = (
        after.number
        if after
        else max((version.number for version in list_versions(spark, root)), default=0)
    )
    candidates = (Version(root, number) for number in count(last_number + 1))
    version = next(
        candidate
        for candidate in candidates
        if try_create_marker(spark, candidate.path("_started"))
    )
    with scratch_scope(spark):
        yield version
    write_json_atomic(spark, version.path(MANIFEST), version.notes)
    log.info("published %s", version.folder)


def open_job_output(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> AbstractContextManager[Version]:
    """Open a new version under ``output_dir``, defaulting to a new shared directory named after the job."""
    return new_version(spark, output_dir or unique_folder_path(spark, job_name))


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from the latest committed version under ``root``."""
    return require_latest_version(spark, root).read(spark, name)
