"""Tests for reading, writing and replacing tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rxsieve.session import run_concurrently
from rxsieve.sources import folders
from rxsieve.sources.csv_files import read_csv, write_csv
from rxsieve.sources.schemas import CLAIMS, INT, TEXT, SchemaError, build_schema
from rxsieve.sources.tables import read_table
from rxsieve.sources.versions import get_latest_version, new_version, read_output
from tests.building import make_claim, make_df
from tests.comparing import assert_same_rows

CODE_AMOUNT_SCHEMA = build_schema(code=TEXT, amount=INT)

# Synthetic strings that expose CSV quoting, escaping and encoding bugs.
EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    " ",
    "\ttab",
    "a,b",
    '"',
    '""',
    '"quoted"',
    'ends with a quote"',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "#hash",
    "null",
    "é 𝄞  ",
    "﻿mark",
    "nul\x00inside",
    "x" * 20_000,
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        make_claim(text, diagnosis_desc=text, anomaly_type=text, total_cost=0.1 + 0.2)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        make_claim(
            "old", -400_000, copay=None, prior_auth_flag=None, total_cost=-1e300
        ),
        make_claim("empty", drug_name=""),
    ]
    write_csv(make_df(spark, "claims", rows), str(tmp_path / "claims"))
    rows[-1]["drug_name"] = None
    loaded = read_csv(spark, str(tmp_path / "claims"), CLAIMS)
    assert_same_rows(loaded.toArrow(), make_df(spark, "claims", rows).toArrow())


@pytest.mark.parametrize(
    "header, problem",
    [("code", "missing column amount"), ("code,amount,x", "unexpected column x")],
)
def test_rejects_csv_with_mismatched_columns(spark, tmp_path, header, problem):
    (tmp_path / "a.csv").write_text(header + "\n")
    with pytest.raises(SchemaError, match=problem):
        read_csv(spark, str(tmp_path), CODE_AMOUNT_SCHEMA)


def test_rejects_csv_value_of_wrong_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,amount\n007,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path), CODE_AMOUNT_SCHEMA).collect()


def test_csv_table_resolves_columns_by_name_and_drops_extra_columns(spark, tmp_path):
    (tmp_path / "specialty_class.csv").write_bytes(
        b"note,therapeutic_class,specialty\r\nx,,007\r\n"
    )
    assert read_table(spark, str(tmp_path), "specialty_class").collect() == [
        ("007", None)
    ]


def test_rejects_parquet_table_with_mismatched_schema(spark, tmp_path):
    pq.write_table(pa.table({"specialty": [7]}), tmp_path / "specialty_class.parquet")
    with pytest.raises(
        SchemaError,
        match="missing column therapeutic_class; specialty is bigint, not string",
    ):
        read_table(spark, str(tmp_path), "specialty_class")


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    root = str(tmp_path)
    assert get_latest_version(spark, root) is None
    with new_version(spark, root) as version:
        spark.range(3).write.parquet(version.path("numbers"))
    with pytest.raises(InterruptedError), new_version(spark, root) as version:
        spark.range(4).write.parquet(version.path("numbers"))
        raise InterruptedError
    assert read_output(spark, root, "numbers").count() == 3
    with new_version(spark, root) as version:
        spark.range(5).write.parquet(version.path("numbers"))
    assert read_output(spark, root, "numbers").count() == 5


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = folders.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(folders.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(Path(checkpoint_dir).name in path for path in files)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        folders.get_shared_folder(spark)


def test_job_scratch_tables_are_deleted_on_commit(spark, tmp_path):
    existing_df = folders.materialize(spark.range(2))
    with new_version(spark, str(tmp_path)) as version:
        scratch_df = run_concurrently(
            spark, {"in a thread": lambda: folders.materialize(spark.range(3))}
        )["in a thread"]
        output_df = folders.write_and_reload(scratch_df, version.path("numbers"))
    assert not any(folders.exists(spark, path) for path in scratch_df.inputFiles())
    assert (existing_df.count(), output_df.count()) == (2, 3)
