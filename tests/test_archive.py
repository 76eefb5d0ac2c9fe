"""Tests that indexed archive lookups match a full scan while reading few rows. All names are fictional."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from rxsieve.operators.common import buckets
from rxsieve.operators.common.buckets import BucketedTable
from rxsieve.operators.common.trigrams import TrigramIndex
from rxsieve.operators.investigate.explorer import ClaimFilter
from rxsieve.plans import dashboard
from rxsieve.plans.search import archive_search, index_archive, read_archive
from rxsieve.sources.tables import create_literal_df
from tests.building import make_claim, write_tables
from tests.comparing import count_rows_read

CLAIM_COUNT = 100_000
SCORES = {"if_anomaly_score": 0.5, "if_prediction": 0, "rule_flags_count": 1}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write and index a test archive, and return the data and index directories."""
    data_dir = tmp_path_factory.mktemp("archive")
    history = [
        make_claim(
            f"C{n:06}",
            pharmacy_id=f"PH{n % 997:04}",
            prescriber_id=f"DR{n % 2003:04}",
            xgb_probability=n % 10 / 10,
        )
        for n in range(CLAIM_COUNT)
    ]
    names = {7: "Dr. Zoé Quux"}
    prescribers = [
        {"prescriber_id": f"DR{n:04}", "full_name": names.get(n), "npi": f"9{n:05}"}
        for n in range(2000)
    ]
    contribution_fields = {
        "feature": "is_weekend",
        "raw_value": 1.0,
        "base_value": -3.0,
    }
    tables = {
        "claim_history": [row | SCORES for row in history],
        "prescribers": prescribers,
        "contributions": [
            {"claim_id": f"C{n:06}", "contribution": n % 3, **contribution_fields}
            for n in range(1, CLAIM_COUNT, 2)
        ],
    }
    index_archive(spark, write_tables(data_dir, tables), f"{data_dir}/index")
    return str(data_dir), f"{data_dir}/index"


def test_trigram_index_finds_all_substring_matches(spark, tmp_path):
    values = [
        "Émile O'Vek",
        "EMILE",
        "ΟΔΟΣ ΣΑ",
        "οδος",
        "İpek",
        "Straße",
        "a%_b\\",
        "😀x😀",
        "aaaa",
        "abcxbcd",
        " ",
        "",
    ]
    search_terms = {
        value[start : start + size]
        for value in values
        for size in (1, 2, 4)
        for start in range(len(value))
    }
    search_terms |= {"", "ÉMILE O'VEK", "abcd", "STRASSE", "zzz", "σ", "ipek"}

    def fold_case(text):
        return "".join(
            (letter.upper() if len(letter.upper()) == 1 else letter).lower()[0]
            for letter in text
        )

    index = TrigramIndex.build(
        create_literal_df(spark, enumerate([*values, None]), "n int, value string"),
        str(tmp_path),
    )
    expected = [
        (row_id, term)
        for row_id, value in enumerate(values)
        for term in search_terms
        if fold_case(term) in fold_case(value)
    ]
    assert sorted(index.containing(search_terms).collect()) == sorted(expected)


def test_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(buckets, "MAX_NAMED_KEYS", 3)
    df = spark.range(3000).withColumn("key", when(col("id") % 3 > 0, col("id") % 40))
    BucketedTable.write(df, str(tmp_path), "key", "id")
    table = BucketedTable.load(spark, str(tmp_path))
    all_rows = df.collect()
    assert sorted(table.all_rows().collect()) == all_rows and table.empty
    for keys in ([], [7], [None, 99], range(5), range(-50, 50)):
        matched_df = table.rows_for(create_literal_df(spark, zip(keys), "key int"))
        assert sorted(matched_df.collect()) == [
            row for row in all_rows if row.key in keys
        ]
        assert len({Path(file).parent for file in matched_df.inputFiles()}) <= len(keys)


def test_sparse_id_lookup_skips_pages_between_ids(spark, folders):
    claim_ids = [f"C{n:06}" for n in range(0, CLAIM_COUNT, 5000)]
    results = []
    rows_read = count_rows_read(
        spark,
        lambda: results.extend(
            read_archive(spark, folders[1]).with_ids(claim_ids).collect()
        ),
    )
    assert (
        sorted(row.claim_id for row in results) == claim_ids
        and rows_read < CLAIM_COUNT / 4
    )


@pytest.mark.parametrize(
    "text, matches",
    [("C054321", 1), ("ZOÉ", 50), ("é", 50), ("ph0996", 100), ("C05432", 0)],
)
def test_selective_search_reads_few_rows_and_no_source_tables(
    spark, folders, text, matches
):
    results = []
    rows_read = count_rows_read(
        spark,
        lambda: results.extend(
            archive_search(spark, "nowhere", folders[1], [text, text]).collect()
        ),
    )
    assert len(results) == matches and rows_read < CLAIM_COUNT / 10


def test_bloom_filter_skips_all_pages_for_missing_id(spark, folders):
    archive = read_archive(spark, folders[1])
    assert count_rows_read(spark, archive.with_ids(["C054321x"]).collect) == 0


def test_search_matching_many_providers_returns_all_their_claims(spark, folders):
    match_counts = (
        archive_search(spark, *folders, texts=["dr"])
        .groupBy("matched_fields")
        .count()
        .collect()
    )
    assert sorted(match_counts) == [
        (["prescriber_id"], CLAIM_COUNT - 50),
        (["prescriber_id", "full_name"], 50),
    ]


@pytest.mark.parametrize(
    "job, options",
    [
        (dashboard.claim_detail, {"claim_id": "C054321"}),
        (
            dashboard.explorer_top_claims,
            {"filters": ClaimFilter(pharmacy_text="H012", risk_tier="High")},
        ),
        (
            dashboard.claim_selection_stats,
            {"filters": ClaimFilter(pharmacy_text="1", prescriber_text="r2002")},
        ),
        (dashboard.prescriber_search, {"texts": ["É", "dr200", "901999"]}),
    ],
)
def test_indexed_dashboard_queries_match_full_scan(spark, folders, job, options):
    (data_dir, index_dir), indexed_results = folders, []
    rows_read = count_rows_read(
        spark,
        lambda: indexed_results.extend(
            job(spark, data_dir, index_dir=index_dir, **options).collect()
        ),
    )
    assert indexed_results and sorted(indexed_results) == sorted(
        job(spark, data_dir, **options).collect()
    )
    assert rows_read < CLAIM_COUNT / 5


def test_claim_detail_without_index_scans_at_most_twice(spark, folders):
    rows_read = count_rows_read(
        spark,
        lambda: dashboard.claim_detail(spark, folders[0], claim_id="C054321").collect(),
    )
    contribution_count = CLAIM_COUNT / 2
    assert rows_read - contribution_count < 2.01 * CLAIM_COUNT


def test_partially_written_index_is_ignored(spark, folders):
    Path(folders[1], "v000002", "by_claim_id").mkdir(parents=True)
    assert archive_search(spark, "nowhere", folders[1], ["C000001"]).count() == 1
