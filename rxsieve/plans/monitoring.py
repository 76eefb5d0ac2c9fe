"""Jobs that monitor the classifier's input features and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.models.boosted import BoostedModel
from rxsieve.operators.models.inputs import MODEL_FEATURES, select_model_inputs
from rxsieve.operators.quality import distributions
from rxsieve.plans.inputs import read_features, read_model
from rxsieve.sources.folders import materialize


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's distribution for normal claims and for each labelled anomaly type."""
    features = read_features(spark, data_dir, columns=("anomaly_type", *MODEL_FEATURES))
    return distributions.compute_distributions_by_pattern(features, MODEL_FEATURES)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    baseline_end: str = "2025-07-01",
    max_psi: float = 0.2,
) -> DataFrame:
    """Measure monthly feature and prediction drift against a baseline of claims before ``baseline_end``."""
    model = read_model(BoostedModel, spark, data_dir, models_dir)
    monitored_columns = [*MODEL_FEATURES, "xgb_probability"]
    features = read_features(spark, data_dir, columns=("service_date", *MODEL_FEATURES))
    scored = model.with_scores(select_model_inputs(features, "service_date"))
    drift_inputs = materialize(scored.select("service_date", *monitored_columns))
    return distributions.compute_monthly_drift(
        drift_inputs, monitored_columns, date.fromisoformat(baseline_end), max_psi
    )
