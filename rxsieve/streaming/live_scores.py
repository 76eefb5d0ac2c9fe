"""Streaming claim scoring using stored profiles, saved models and a fixed score scale."""

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.features.table import (
    UNUSED_TEXT_COLUMNS,
    Profiles,
    with_features,
)
from rxsieve.operators.models.scorer import FixedScoreScale, Scorer
from rxsieve.plans.inputs import read_model
from rxsieve.sources.folders import unique_folder_path
from rxsieve.sources.merged_table import MergedTable
from rxsieve.sources.schemas import DOUBLE, INT, TEXT, build_schema
from rxsieve.sources.tables import read_table, read_tables, stream_table
from rxsieve.sources.versions import Version, get_latest_version, new_version
from rxsieve.streaming.batches import BYTES_PER_BATCH, add_once, cached, drain

SCORES_SCHEMA = build_schema(
    claim_id=TEXT,
    if_anomaly_score=DOUBLE,
    xgb_probability=DOUBLE,
    rule_flags_count=INT,
    rule_score=DOUBLE,
    ensemble_score=DOUBLE,
    ensemble_prediction=INT,
    risk_tier=TEXT,
)


def score_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of scores for all claims processed so far."""
    return MergedTable(spark, f"{output_dir}/scores", SCORES_SCHEMA)


def write_profiles(spark: SparkSession, data_dir: str, output_dir: str) -> Version:
    """Build and save profiles of all claims in ``data_dir``. The stream in ``output_dir`` loads them on next start."""
    with new_version(spark, f"{output_dir}/profiles") as version:
        profiles = Profiles.build(
            *read_tables(spark, data_dir, "claims", "prescribers", "pharmacies")
        )
        profiles.save(spark, version.folder)
    return version


def stream_score_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    scale: FixedScoreScale | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    watch_seconds: float = 0,
) -> DataFrame:
    """Score unprocessed claim files and return all stored scores. The first run saves the profiles.

    Claims with an unknown prescriber, pharmacy or member are still scored, with missing features set to 0.
    ``watch_seconds`` keeps the stream scoring new files for that long, with the profiles cached between batches.
    """
    folder = output_dir or unique_folder_path(spark, "live-scores")
    profiles_version = get_latest_version(
        spark, f"{folder}/profiles"
    ) or write_profiles(spark, data_dir, folder)
    profiles = Profiles.load(spark, profiles_version.folder)
    drugs = read_table(spark, data_dir, "drug_reference")
    scorer = read_model(Scorer, spark, data_dir, models_dir)
    scores = score_table(spark, folder)

    def score_and_write(
        claims: DataFrame, batch_profiles: Profiles, batch_id: int
    ) -> None:
        features = with_features(claims, drugs, batch_profiles.covering(claims))
        add_once(
            scores,
            batch_id,
            scorer.score(features, scale or scorer.frozen_scale()).select(
                SCORES_SCHEMA.names
            ),
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The first batch is the backlog, which is too large to cache and needs most of the profiles anyway.
        if batch_id == 0:
            score_and_write(batch_df, profiles.measured(), batch_id)
            return
        with cached(batch_df) as claims:
            score_and_write(claims, get_profiles_for(claims), batch_id)

    claims_stream = stream_table(spark, data_dir, "claims", bytes_per_batch).drop(
        *UNUSED_TEXT_COLUMNS
    )
    with profiles.serving() as get_profiles_for:
        drain(claims_stream, folder, score_batch, watch_seconds)
    return scores.read()
