"""Jobs that query individual investigator dashboard datasets or refresh them all in one run.

``scores_dir`` is the output directory of a training or scoring run, and ``explanations_dir`` is the output directory
of ``explain_all_claims``. If omitted, the archived claims and contributions are used. ``index_dir`` holds the claim
index built by ``index_archive``; if set, jobs use index lookups instead of a full scan.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rxsieve.operators.common.joins import union_all
from rxsieve.operators.evaluation import curves, metrics
from rxsieve.operators.explain.reports import compute_global_importance
from rxsieve.operators.explain.text import collect_top_reasons
from rxsieve.operators.features.entities import build_prescriber_profiles
from rxsieve.operators.features.totals import PAIR_MEMBER_KEYS, aggregate_totals
from rxsieve.operators.investigate import explorer, overview, prescribers
from rxsieve.operators.investigate.explorer import ClaimFilter
from rxsieve.plans.inputs import read_contributions, read_scored
from rxsieve.plans.search import read_archive
from rxsieve.sources.csv_files import read_csv, write_csv
from rxsieve.sources.folders import materialize, write_tables_concurrently
from rxsieve.sources.tables import read_table, read_tables
from rxsieve.sources.versions import open_job_output

# Default explorer filter and suggested queries for the search page.
INITIAL_FILTER = ClaimFilter(
    anomaly_type="none", risk_tier="Medium", pharmacy_text="ph", prescriber_text="1"
)
EXAMPLE_SEARCHES = ("VEK", "É", "dr00", "42")

ALL_CLAIMS_FILTER = ClaimFilter(min_score=None)

log = logging.getLogger(__name__)


def overview_kpis(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return the overview KPIs: claim count, flag rate, cost, expected savings and critical alerts."""
    return overview.kpis(read_scored(spark, data_dir, scores_dir))


def anomaly_type_summary(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Summarise labelled anomalies by type: volume, share, detection rate, mean score and cost."""
    return overview.anomaly_type_summary(read_scored(spark, data_dir, scores_dir))


def risk_tier_distribution(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Count the claims in each risk tier."""
    return overview.tier_distribution(read_scored(spark, data_dir, scores_dir))


def monthly_flag_trend(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return total and flagged claim counts by month."""
    return overview.monthly_trend(read_scored(spark, data_dir, scores_dir))


def top_risky_entities(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the pharmacies and prescribers with the highest mean score."""
    return overview.top_risky_entities(read_scored(spark, data_dir, scores_dir), count)


def explorer_filter_stats(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    min_score: float = explorer.MIN_SCORE,
) -> DataFrame:
    """Compute the explorer's summary statistics for every combination of anomaly type and risk tier."""
    return explorer.compute_filter_stats_grid(
        read_scored(spark, data_dir, scores_dir), min_score
    )


def _read_matching_claims(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None,
    index_dir: str | None,
    filters: ClaimFilter,
) -> DataFrame:
    if index_dir is None:
        return filters.apply(read_scored(spark, data_dir, scores_dir))
    return read_archive(spark, index_dir).passing(filters)


def explorer_top_claims(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    filters: ClaimFilter = INITIAL_FILTER,
    count: int = 500,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the highest-risk claims that match ``filters``."""
    return explorer.get_top_claims(
        _read_matching_claims(spark, data_dir, scores_dir, index_dir, filters),
        ALL_CLAIMS_FILTER,
        count,
    )


def claims_explorer_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
    filters: ClaimFilter = ClaimFilter(),
) -> DataFrame:
    """Export matching claims to ``claims.csv``, sorted by descending risk across part files, and read them back."""
    matching_claims = explorer.get_matching_claims(
        read_scored(spark, data_dir, scores_dir), filters
    )
    with open_job_output(spark, output_dir, "claims-export") as output:
        write_csv(matching_claims, output.path("claims.csv"))
    return read_csv(spark, output.path("claims.csv"), matching_claims.schema)


def claim_detail(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    explanations_dir: str | None = None,
    claim_id: str | None = None,
    filters: ClaimFilter = ALL_CLAIMS_FILTER,
    index_dir: str | None = None,
) -> DataFrame:
    """Return details, scores and explanations for one claim or all matching claims, and log summary statistics."""
    claim_filter = (
        filters if claim_id is None else replace(filters, claim_ids=[claim_id])
    )
    matching_claims = _read_matching_claims(
        spark, data_dir, scores_dir, index_dir, claim_filter
    )
    if claim_filter != ALL_CLAIMS_FILTER:
        matching_claims = materialize(matching_claims)
    log.info(
        "selected: %s",
        explorer.compute_filter_stats(matching_claims, ALL_CLAIMS_FILTER)
        .first()
        .asDict(),
    )
    if (
        index_dir
        and not explanations_dir
        and (reasons_index := read_archive(spark, index_dir).tables.get("reasons"))
    ):
        return explorer.get_claim_details(
            matching_claims, reasons_index.rows_for(matching_claims)
        )
    id_filter = replace(ALL_CLAIMS_FILTER, claim_ids=claim_filter.claim_ids)
    contributions = id_filter.apply(
        read_contributions(spark, data_dir, explanations_dir)
    )
    return explorer.get_claim_details(
        matching_claims, collect_top_reasons(contributions)
    )


def claim_selection_stats(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    filters: ClaimFilter = INITIAL_FILTER,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the claim count, labelled anomalies, mean score and cost for claims that match ``filters``."""
    return explorer.compute_filter_stats(
        _read_matching_claims(spark, data_dir, scores_dir, index_dir, filters),
        ALL_CLAIMS_FILTER,
    )


def flagged_claim_queue(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    explanations_dir: str | None = None,
    count: int = 200,
) -> DataFrame:
    """Return the highest-risk flagged claims with their details and top reason."""
    scored = read_scored(spark, data_dir, scores_dir)
    contributions = read_contributions(spark, data_dir, explanations_dir)
    return explorer.build_flagged_queue(scored, contributions, count)


def _load_prescriber_cards(
    spark: SparkSession, data_dir: str, scored: DataFrame
) -> DataFrame:
    return prescribers.build_prescriber_cards(
        scored, read_table(spark, data_dir, "prescribers")
    )


def prescriber_risk_ranking(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return all prescribers and their details, ranked by mean score."""
    return prescribers.rank_by_risk(
        _load_prescriber_cards(
            spark, data_dir, read_scored(spark, data_dir, scores_dir)
        )
    )


def prescriber_search(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    texts: Sequence[str] = EXAMPLE_SEARCHES,
    index_dir: str | None = None,
) -> DataFrame:
    """For each search term, return the twenty highest-risk prescribers whose ID, name or provider number contains it."""
    if index_dir is None:
        scored = read_scored(spark, data_dir, scores_dir)
    else:
        scored = read_archive(spark, index_dir).of_providers("prescriber_id", texts)
    return prescribers.search(_load_prescriber_cards(spark, data_dir, scored), texts)


def prescriber_claim_breakdown(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return each prescriber's flagged claims by anomaly type and their ten most prescribed drugs."""
    return prescribers.build_claim_breakdown(read_scored(spark, data_dir, scores_dir))


def prescriber_pharmacy_links(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Return each prescriber's ten most used pharmacies, with claim and flag counts."""
    return prescribers.get_top_pharmacies(read_scored(spark, data_dir, scores_dir))


def prescriber_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prescriber with peers in the same specialty on five metrics."""
    claims, prescriber_details = read_tables(spark, data_dir, "claims", "prescribers")
    return prescribers.compare_with_peers(
        build_prescriber_profiles(
            materialize(aggregate_totals(claims, PAIR_MEMBER_KEYS)), prescriber_details
        )
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
    explanations_dir: str | None = None,
) -> DataFrame:
    """Write all dashboard tables as one version from the same snapshot of scores, and return their row counts."""
    scored = materialize(read_scored(spark, data_dir, scores_dir))
    contributions = read_contributions(spark, data_dir, explanations_dir)
    pages: dict[str, dict[str, Callable[[], DataFrame]]] = {
        "overview": {
            "overview_kpis": lambda: overview.kpis(scored),
            "anomaly_type_summary": lambda: overview.anomaly_type_summary(scored),
            "risk_tier_distribution": lambda: overview.tier_distribution(scored),
            "monthly_flag_trend": lambda: overview.monthly_trend(scored),
            "top_risky_entities": lambda: overview.top_risky_entities(scored),
        },
        "explorer": {
            "explorer_filter_stats": lambda: explorer.compute_filter_stats_grid(scored),
            "explorer_top_claims": lambda: explorer.get_top_claims(
                scored, INITIAL_FILTER
            ),
        },
        "prescribers": {
            "prescriber_risk_ranking": lambda: prescribers.rank_by_risk(
                _load_prescriber_cards(spark, data_dir, scored)
            ),
            "prescriber_claim_breakdown": lambda: prescribers.build_claim_breakdown(
                scored
            ),
            "prescriber_peer_comparison": lambda: prescriber_peer_comparison(
                spark, data_dir
            ),
            "prescriber_pharmacy_links": lambda: prescribers.get_top_pharmacies(scored),
        },
        "performance": {
            "model_comparison": lambda: metrics.compare_models(scored),
            "confusion_matrices": lambda: metrics.compute_confusion_matrices(scored),
            "detection_rate_by_type": lambda: metrics.detection_rate_by_type(scored),
            "roc_and_pr_curves": lambda: curves.curve_points(scored),
        },
        "explanations": {
            "global_feature_importance": lambda: compute_global_importance(
                contributions
            ),
            "flagged_claim_queue": lambda: explorer.build_flagged_queue(
                scored, contributions
            ),
        },
    }
    builders = {
        name: build for datasets in pages.values() for name, build in datasets.items()
    }
    with open_job_output(spark, output_dir, "dashboard") as output:
        written_tables = write_tables_concurrently(spark, output.folder, **builders)
    return union_all(
        *(
            written_tables[name].agg(
                lit(page).alias("page"),
                lit(name).alias("dataset"),
                F.count("*").alias("row_count"),
            )
            for page, datasets in pages.items()
            for name in datasets
        )
    )
