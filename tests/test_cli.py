"""Tests for the CLI and its SparkSession configuration."""

from rxsieve import cli
from rxsieve.operators.models.ensemble import EnsembleSettings
from rxsieve.plans import scoring
from rxsieve.session import build_session
from rxsieve.sources.tables import read_table


def test_tuning_defaults_do_not_override_existing_config(spark, configure):
    configure({"spark.sql.codegen.hugeMethodLimit": "9000"})
    conf = build_session().conf
    assert conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "2"


def test_cli_arguments_are_parsed_using_job_signature():
    raw_args = ["output_dir=2026", 'ensemble={"threshold": 0.7}']
    parsed_args = cli.parse_job_arguments(scoring.score_with_saved_models, raw_args)
    assert parsed_args == {
        "output_dir": "2026",
        "ensemble": EnsembleSettings(threshold=0.7),
    }


def test_cli_fails_on_errors_but_not_on_warnings(spark, odd_dir, empty_dir, tmp_path):
    assert cli.main(["validate_dataset", empty_dir, "--strict"]) == 0
    options = ["plan_year=2024", "--strict", "--write", str(tmp_path / "report")]
    assert cli.main(["validate_dataset", odd_dir, *options]) == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 10
