"""Jobs that explain the classifier's scores.

``models_dir`` is the output directory of a training or scoring run; if omitted, the classifier is loaded from
``model_nodes``. ``explanations_dir`` is the output directory of ``explain_all_claims``; if omitted, the reports
read the archived ``contributions``.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from rxsieve import __version__
from rxsieve.functions.draws import DEFAULT_SEED
from rxsieve.functions.hashing import row_hash
from rxsieve.operators.common.joins import union_all
from rxsieve.operators.explain import (
    interactions,
    partial_dependence,
    reports,
    shapley,
    text,
    what_if,
)
from rxsieve.operators.features.table import UNUSED_TEXT_COLUMNS
from rxsieve.operators.models import sampling
from rxsieve.operators.models.boosted import BoostedModel, BoostingSettings, fit_boosted
from rxsieve.plans.inputs import (
    EXPLANATIONS,
    FEATURE_SOURCES,
    read_classifier_and_inputs,
    read_contributions,
    read_inputs,
    read_model,
    read_scored,
    read_training_inputs,
)
from rxsieve.sources.folders import get_shared_folder, write_and_reload
from rxsieve.sources.tables import read_table, read_tables
from rxsieve.sources.versions import get_latest_version, open_job_output, new_version


def _compute_fingerprint(tables: Sequence[DataFrame], model: BoostedModel) -> str:
    """Hash the table contents (ignoring row order), the model and the package version used to compute features."""
    row_hashes = (
        table.select(row_hash(table.drop(*UNUSED_TEXT_COLUMNS).columns).alias("hash"))
        for table in tables
    )
    digests = union_all(*(df.agg(F.count("*"), bit_xor("hash")) for df in row_hashes))
    parts = (
        __version__,
        sorted(map(str, digests.collect())),
        model.scaling,
        list(model.trees.nodes.values()),
    )
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _get_flagged_claims(model: BoostedModel, inputs: DataFrame) -> DataFrame:
    return model.with_scores(inputs).filter(col("xgb_prediction") == 1)


def explain_all_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute exact Shapley contributions to each claim's log-odds, and cache them with the raw inputs.

    A completed cache is reused if its fingerprint matches the current tables, model and package version.
    """
    model = read_model(BoostedModel, spark, data_dir, models_dir)
    fingerprint = _compute_fingerprint(
        read_tables(spark, data_dir, *FEATURE_SOURCES), model
    )
    cache_dir = output_dir or f"{get_shared_folder(spark)}/explanations-{fingerprint}"
    cache = get_latest_version(spark, cache_dir)
    if cache is None or cache.notes.get("fingerprint") != fingerprint:
        with new_version(spark, cache_dir) as cache:
            write_and_reload(
                shapley.explain(read_inputs(spark, data_dir), model),
                cache.path(EXPLANATIONS),
            )
            cache.notes["fingerprint"] = fingerprint
    return spark.read.parquet(cache.path(EXPLANATIONS)).select(
        "claim_id", "base_value", "margin", "contributions.*"
    )


def sampled_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    sample_size: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate global feature importance from a random sample of claims, and save the sample's explanations."""
    model = read_model(BoostedModel, spark, data_dir, models_dir)
    sample_ids = sampling.sample_claim_ids(
        read_table(spark, data_dir, "claims"), sample_size, seed
    )
    with open_job_output(spark, output_dir, "sampled-explanations") as output:
        explanations = write_and_reload(
            shapley.explain(read_inputs(spark, data_dir, only=sample_ids), model),
            output.path(EXPLANATIONS),
        )
    return reports.compute_sample_importance(explanations)


def explain_flagged_claims(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    reasons: int = 5,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the top ``reasons`` feature contributions for each claim flagged by the classifier.

    Trains a new classifier if ``models_dir`` is omitted.
    """
    if models_dir is None:
        inputs, scaling = read_training_inputs(spark, data_dir)
        model = fit_boosted(
            sampling.get_training_claims(inputs, boosting.seed), scaling, boosting
        )
    else:
        model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    return reports.summarise_top_contributions(
        shapley.explain(_get_flagged_claims(model, inputs), model), reasons
    )


def feature_interactions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank all feature pairs by their Shapley interaction in the saved classifier across all claims."""
    model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    return interactions.compute_feature_interactions(inputs, model)


def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    axes: Mapping[str, Sequence[float]] = what_if.SCENARIO_AXES,
) -> DataFrame:
    """Return the saved classifier's probability for every combination of the feature values in ``axes``."""
    model = read_model(BoostedModel, spark, data_dir, models_dir)
    return what_if.score_scenarios(what_if.build_scenario_grid(spark, axes), model)


def what_if_per_claim(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rescore each claim flagged by the saved classifier, setting one key feature at a time to its baseline value."""
    model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    return what_if.score_feature_ablations(_get_flagged_claims(model, inputs), model)


def what_if_curves(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    axes: Mapping[str, Sequence[float]] = partial_dependence.CURVE_AXES,
) -> DataFrame:
    """Compute the saved classifier's partial dependence curve over all claims for each feature in ``axes``."""
    model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    return partial_dependence.compute_partial_dependence(inputs, model, axes)


def what_if_tipping_points(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    axes: Mapping[str, Sequence[float]] = partial_dependence.CURVE_AXES,
) -> DataFrame:
    """Find counterfactuals for each claim flagged by the saved classifier.

    For each feature in ``axes``, returns the nearest value that would flip the prediction.
    """
    model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    return partial_dependence.find_counterfactuals(
        _get_flagged_claims(model, inputs), model, axes
    )


def global_feature_importance(
    spark: SparkSession, data_dir: str, explanations_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution."""
    return reports.compute_global_importance(
        read_contributions(spark, data_dir, explanations_dir)
    )


def claim_waterfalls(
    spark: SparkSession,
    data_dir: str,
    explanations_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return each explained claim's ``count`` largest contributions, with direction and running total."""
    return reports.build_waterfalls(
        read_contributions(spark, data_dir, explanations_dir), count
    )


def explanation_text(
    spark: SparkSession,
    data_dir: str,
    explanations_dir: str | None = None,
    scores_dir: str | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a human-readable explanation for each explained claim. ``labels`` overrides feature display names."""
    contributions = read_contributions(spark, data_dir, explanations_dir)
    return text.explanation_text(
        contributions, read_scored(spark, data_dir, scores_dir), labels=labels
    )


def feature_dependence(
    spark: SparkSession,
    data_dir: str,
    explanations_dir: str | None = None,
    feature: str = "quantity_vs_typical",
    interaction: str | None = "is_controlled",
) -> DataFrame:
    """Return dependence plot data: the values and contributions of ``feature``, and the values of ``interaction``."""
    return reports.build_dependence_data(
        read_contributions(spark, data_dir, explanations_dir), feature, interaction
    )
