"""Batch scoring of claims with previously trained models.

``models_dir`` is the output folder of an earlier training or scoring run. If omitted, the models are loaded
from the ``model_nodes`` table.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.evaluation.detectors import BOOSTED_THRESHOLD
from rxsieve.operators.investigate import changes
from rxsieve.operators.models.ensemble import EnsembleSettings, with_ensemble
from rxsieve.operators.models.forest import Forest
from rxsieve.operators.models.scorer import CLAIM_DETAIL_COLUMNS, Scorer
from rxsieve.plans.inputs import (
    INPUT_COLUMNS,
    MODEL_FOLDERS,
    SCORED_CLAIMS,
    read_classifier_and_inputs,
    read_features,
    read_inputs,
    read_model,
    read_scored,
)
from rxsieve.session import run_concurrently
from rxsieve.sources import feed
from rxsieve.sources.folders import materialize, write_and_reload
from rxsieve.sources.tables import read_table
from rxsieve.sources.versions import open_job_output

# Feature table columns needed to build the scored table.
_REQUIRED_COLUMNS = (*CLAIM_DETAIL_COLUMNS, *INPUT_COLUMNS)


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    ensemble: EnsembleSettings | None = None,
) -> DataFrame:
    """Write and return ``scored_claims``, saving the ``models`` and settings used alongside it.

    ``ensemble`` overrides the settings that were saved with the models.
    """
    with open_job_output(spark, output_dir, "scoring") as output:

        def load_and_copy_models() -> Scorer:
            saved_scorer = read_model(Scorer, spark, data_dir, models_dir)
            scorer = replace(saved_scorer, settings=ensemble or saved_scorer.settings)
            scorer.save(spark, output.path(MODEL_FOLDERS[Scorer]))
            return scorer

        load_features = partial(
            read_features, spark, data_dir, columns=_REQUIRED_COLUMNS
        )
        results = run_concurrently(
            spark, {"scorer": load_and_copy_models, "features": load_features}
        )
        return write_and_reload(
            results["scorer"].score(results["features"]), output.path(SCORED_CLAIMS)
        )


def rescore_after_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed into the claims, rescore all claims, and report which alerts are raised or withdrawn.

    Profiles depend on all claims, so even an unmodified claim's score can change. Each run writes ``quarantine``,
    ``scored_claims``, the returned ``changes``, and their raised and withdrawn subset as ``alerts``.
    ``scores_dir`` holds the baseline scores from before the delivery; if omitted, they are computed here.
    """
    scorer = read_model(Scorer, spark, data_dir, models_dir)
    claims = read_table(spark, data_dir, "claims")

    def get_baseline_scores() -> DataFrame:
        if scores_dir:
            return read_scored(spark, data_dir, scores_dir)
        unused_columns = (name for name in CLAIM_DETAIL_COLUMNS if name != "claim_id")
        return scorer.score(
            read_features(spark, data_dir, columns=INPUT_COLUMNS).drop(*unused_columns)
        )

    def score_updated_claims() -> DataFrame:
        features = read_features(
            spark,
            data_dir,
            claims=changes.upsert_delivery(claims, delivered_claims),
            columns=_REQUIRED_COLUMNS,
        )
        return write_and_reload(scorer.score(features), output.path(SCORED_CLAIMS))

    with open_job_output(spark, output_dir, "rescoring") as output:
        parsed = materialize(feed.parse_feed(read_table(spark, data_dir, "claim_feed")))
        write_and_reload(
            feed.get_quarantined_lines(parsed).unionByName(
                feed.find_unexpected_headers(parsed)
            ),
            output.path("quarantine"),
        )
        delivered_claims = materialize(
            changes.latest_versions(feed.get_accepted_claims(parsed))
        )
        scores = run_concurrently(
            spark, {"before": get_baseline_scores, "after": score_updated_claims}
        )
        alert_changes = write_and_reload(
            changes.compute_alert_changes(**scores, delivered=delivered_claims),
            output.path("changes"),
        )
        write_and_reload(
            alert_changes.filter("alert_change IN ('raised', 'withdrawn')"),
            output.path("alerts"),
        )
    return alert_changes


def saved_forest_scores(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each claim's anomaly score from the saved isolation forest."""
    forest = read_model(Forest, spark, data_dir, models_dir)
    raw_scores = read_inputs(spark, data_dir).select(
        "claim_id", forest.raw_score().alias("raw_score")
    )
    return forest.with_verdict(materialize(raw_scores))


def saved_boosted_scores(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    threshold: float = BOOSTED_THRESHOLD,
    tree_count: int | None = None,
) -> DataFrame:
    """Return each claim's fraud probability from the saved classifier, or only its first ``tree_count`` trees."""
    model, inputs = read_classifier_and_inputs(spark, data_dir, models_dir)
    if tree_count is not None:
        model = replace(model, trees=model.trees.first(tree_count))
    scores = model.with_scores(inputs, threshold)
    return scores.select("claim_id", "margin", "xgb_probability", "xgb_prediction")


def ensemble_scores(
    spark: SparkSession, data_dir: str, ensemble: EnsembleSettings = EnsembleSettings()
) -> DataFrame:
    """Blend the archived forest, classifier and rule outputs into one score, prediction and risk tier per claim."""
    scores = with_ensemble(read_table(spark, data_dir, "claim_history"), ensemble)
    return scores.select(
        "claim_id", "rule_score", "ensemble_score", "ensemble_prediction", "risk_tier"
    )
