"""Bundle both models and the ensemble settings for saving, loading and scoring."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxsieve.operators.features.rules import RULES
from rxsieve.operators.models.boosted import BoostedModel, with_probability
from rxsieve.operators.models.ensemble import EnsembleSettings, with_ensemble
from rxsieve.operators.models.forest import Forest
from rxsieve.operators.models.inputs import select_model_inputs
from rxsieve.sources.folders import materialize, read_json, write_json_atomic

# Columns of the scored table: claim details followed by scores.
CLAIM_DETAIL_COLUMNS = (
    "claim_id",
    "service_date",
    "member_id",
    "prescriber_id",
    "pharmacy_id",
    "ndc",
    "drug_name",
    "therapeutic_class",
    "quantity",
    "days_supply",
    "total_cost",
    "is_anomaly",
    "anomaly_type",
)
SCORE_COLUMNS = (
    "if_anomaly_score",
    "if_prediction",
    "xgb_probability",
    "xgb_prediction",
    "rule_flags_count",
    "rule_score",
    "ensemble_score",
    "ensemble_prediction",
    "risk_tier",
)


@dataclass(frozen=True)
class FixedScoreScale:
    """Fixed scaling bounds that replace the batch min and max, so a score does not depend on other claims."""

    lowest_forest_score: float = 0.35
    highest_forest_score: float = 0.75
    max_flags: int = len(RULES)


@dataclass(frozen=True)
class Scorer:
    """The models and ensemble settings needed to score a feature table."""

    forest: Forest
    boosted: BoostedModel
    settings: EnsembleSettings = EnsembleSettings()

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Scorer":
        """Build a scorer from the two models in a node table, using the default settings."""
        return cls(Forest.from_nodes(nodes), BoostedModel.from_nodes(nodes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load the scorer that ``save`` wrote to ``path``, rejecting weights that do not sum to 1."""
        metadata = read_json(spark, f"{path}/ensemble.json")
        settings = EnsembleSettings(**metadata["settings"])
        forest_path, boosted_path = (
            f"{path}/{metadata['locations'][name]}" for name in ("forest", "boosted")
        )
        return cls(
            Forest.load(spark, forest_path),
            BoostedModel.load(spark, boosted_path),
            settings,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both models, then the settings with the models' locations relative to ``path``."""
        models = {"forest": self.forest, "boosted": self.boosted}
        for name, model in models.items():
            model.save(spark, f"{path}/{name}")
        metadata = {
            "settings": asdict(self.settings),
            "locations": {name: name for name in models},
        }
        write_json_atomic(spark, f"{path}/ensemble.json", metadata)

    def frozen_scale(self) -> FixedScoreScale:
        """Return a fixed scale from the forest's training score range, or the default if that is unknown."""
        return (
            FixedScoreScale(*self.forest.score_range)
            if self.forest.score_range
            else FixedScoreScale()
        )

    def raw_scores(self, features: DataFrame) -> DataFrame:
        """Return the unscaled rule and model outputs, with any ``CLAIM_DETAIL_COLUMNS`` present in ``features``."""
        detail_columns = [
            name for name in CLAIM_DETAIL_COLUMNS if name in features.columns
        ]
        return select_model_inputs(features, *detail_columns).select(
            *detail_columns,
            col("rule_flags_count").cast("int"),
            self.forest.raw_score().alias("raw_score"),
            self.boosted.margin().alias("margin"),
        )

    def blend(
        self, raw_df: DataFrame, fixed_scale: FixedScoreScale | None = None
    ) -> DataFrame:
        """Build the scored table from ``raw_scores`` output, which should be materialized unless ``fixed_scale`` is set."""
        score_range = fixed_scale and (
            fixed_scale.lowest_forest_score,
            fixed_scale.highest_forest_score,
        )
        scaled_df = with_probability(self.forest.with_verdict(raw_df, score_range))
        detail_columns = [
            name for name in CLAIM_DETAIL_COLUMNS if name in raw_df.columns
        ]
        return with_ensemble(
            scaled_df, self.settings, fixed_scale and fixed_scale.max_flags
        ).select(*detail_columns, *SCORE_COLUMNS)

    def score(
        self, features: DataFrame, fixed_scale: FixedScoreScale | None = None
    ) -> DataFrame:
        """Score the claims, returning any ``CLAIM_DETAIL_COLUMNS`` present in ``features`` and the ``SCORE_COLUMNS``.

        Forest and rule scores are scaled by the extreme values in this batch unless ``fixed_scale`` is set.
        """
        raw_df = self.raw_scores(features)
        return self.blend(raw_df if fixed_scale else materialize(raw_df), fixed_scale)
