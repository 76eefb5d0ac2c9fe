"""Tests for running the corpus jobs from the command line."""

from rxsieve import cli
from rxsieve.llm.__main__ import JOBS


def test_job_applies_settings_and_writes_output(spark, sample_dir, tmp_path):
    argv = [
        "document_sketches",
        sample_dir,
        'sketches={"k": 16}',
        "--write",
        str(tmp_path / "sketches"),
    ]
    assert cli.main(argv, JOBS) == 0
    sketch_sizes = [
        len(row.sketch)
        for row in spark.read.parquet(str(tmp_path / "sketches")).collect()
    ]
    assert (len(sketch_sizes), max(sketch_sizes)) == (200, 16)
