"""Shared readers for job inputs: features, model inputs, saved models and scored claims."""

from collections.abc import Collection
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from rxsieve.operators.explain.shapley import unpivot_contributions
from rxsieve.operators.features.point_in_time import point_in_time_profiles
from rxsieve.operators.features.table import (
    Profiles,
    with_features,
    with_in_sample_features,
)
from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.ensemble import with_ensemble
from rxsieve.operators.models.forest import Forest
from rxsieve.operators.models.inputs import MODEL_FEATURES, Scaling, select_model_inputs
from rxsieve.operators.models.scorer import Scorer
from rxsieve.operators.signals.scorecards import build_claim_pattern_flags
from rxsieve.session import run_concurrently
from rxsieve.sources.folders import materialize
from rxsieve.sources.schemas import LABEL
from rxsieve.sources.tables import read_table, read_tables
from rxsieve.sources.versions import read_output, require_latest_version

FEATURE_SOURCES = ("claims", "drug_reference", "prescribers", "pharmacies")
PATTERN_SOURCES = (
    "claims",
    "drug_reference",
    "class_diagnosis",
    "members",
    "condition_class",
)
INPUT_COLUMNS = ("claim_id", LABEL, *MODEL_FEATURES)

# Relative paths of job outputs that downstream jobs read.
MODEL_FOLDERS = {
    Scorer: "models",
    Forest: "models/forest",
    BoostedModel: "models/boosted",
}
SCORED_CLAIMS = "scored_claims"
EXPLANATIONS = "explanations"

Model = TypeVar("Model", Scorer, Forest, BoostedModel)


def read_features(
    spark: SparkSession,
    data_dir: str,
    *,
    medians: bool = False,
    only: DataFrame | None = None,
    where: Column | None = None,
    claims: DataFrame | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Build the feature table for the claims in ``data_dir``.

    ``medians`` adds the two median features, which are omitted by default because no model uses them.
    ``only`` filters the output by claim ID and ``where`` by a predicate. Features are still computed from all claims.
    ``claims`` replaces the claims table in ``data_dir`` entirely.
    ``columns`` lists every column the caller needs; other columns may be pruned.
    """
    stored_claims, drugs, prescribers, pharmacies = read_tables(
        spark, data_dir, *FEATURE_SOURCES
    )
    claims = stored_claims if claims is None else claims
    profiles = Profiles.build(claims, prescribers, pharmacies)
    if medians:
        profiles = profiles.with_medians(claims)
    filtered_claims = claims if where is None else claims.filter(where)
    if only is None:
        return with_in_sample_features(filtered_claims, drugs, profiles, columns)
    return with_features(
        filtered_claims.join(only, "claim_id", "semi"), drugs, profiles
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *, only: DataFrame | None = None
) -> DataFrame:
    """Return each claim's ID, label and cleaned, unscaled model inputs."""
    return select_model_inputs(
        read_features(spark, data_dir, only=only, columns=INPUT_COLUMNS),
        "claim_id",
        LABEL,
    )


def read_extended_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``read_inputs`` with the anomaly type, plus point-in-time profiles and pattern flags as extra features."""
    builders = {
        "features": lambda: read_features(
            spark, data_dir, columns=(*INPUT_COLUMNS, "anomaly_type")
        ),
        "profiles": lambda: point_in_time_profiles(
            read_table(spark, data_dir, "claims")
        ),
        "flags": lambda: build_claim_pattern_flags(
            *read_tables(spark, data_dir, *PATTERN_SOURCES)
        ),
    }
    features, profiles, flags = run_concurrently(spark, builders).values()
    date_columns = (name for name, dtype in profiles.dtypes if dtype == "date")
    extra_features = profiles.drop(*date_columns).join(
        flags.drop("pattern_count"), "claim_id"
    )
    feature_names = [*MODEL_FEATURES, *extra_features.drop("claim_id").columns]
    return select_model_inputs(
        features.join(extra_features, "claim_id"),
        "claim_id",
        LABEL,
        "anomaly_type",
        names=feature_names,
    )


def read_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaling]:
    """Return the model inputs, materialized for reuse across training passes, and their fitted scaling."""
    inputs = materialize(read_inputs(spark, data_dir))
    return inputs, Scaling.fit(inputs)


def read_model(
    model_class: type[Model],
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
) -> Model:
    """Load the forest, classifier or full scorer from ``models_dir``, or from ``model_nodes`` if it is omitted."""
    if models_dir is None:
        return model_class.from_nodes(read_table(spark, data_dir, "model_nodes"))
    return model_class.load(
        spark,
        require_latest_version(spark, models_dir).path(MODEL_FOLDERS[model_class]),
    )


def read_classifier_and_inputs(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> tuple[BoostedModel, DataFrame]:
    """Load the classifier and the standard or extended inputs, depending on which it was trained on."""
    model = read_model(BoostedModel, spark, data_dir, models_dir)
    input_reader = (
        read_inputs
        if set(model.scaling.features) <= set(MODEL_FEATURES)
        else read_extended_inputs
    )
    return model, input_reader(spark, data_dir)


def read_scored(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Read scored claims from ``scores_dir``, or the archived claims with ensemble scores added if it is omitted."""
    if scores_dir is None:
        return with_ensemble(read_table(spark, data_dir, "claim_history"))
    return read_output(spark, scores_dir, SCORED_CLAIMS)


def read_contributions(
    spark: SparkSession, data_dir: str, explanations_dir: str | None = None
) -> DataFrame:
    """Read contributions per claim and feature from ``explanations_dir``, or from the archive if it is omitted."""
    if explanations_dir is None:
        return read_table(spark, data_dir, "contributions")
    return unpivot_contributions(read_output(spark, explanations_dir, EXPLANATIONS))
