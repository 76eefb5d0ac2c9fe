"""Definitions of the detectors whose scores and flags appear in a scored table."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

BOOSTED_THRESHOLD = 0.5

# Minimum number of triggered rules for the standalone rules detector to flag a claim.
MIN_RULE_FLAGS = 2


@dataclass(frozen=True)
class Detector:
    """A detector's name, risk score column and SQL condition for flagging a claim."""

    name: str
    score: str
    condition: str

    def flags(self) -> Column:
        """Return a non-null boolean column indicating whether the detector flags the claim."""
        return coalesce(expr(self.condition), lit(False))


FOREST = Detector("forest", "if_anomaly_score", "if_prediction = 1")
BOOSTED = Detector(
    "boosted", "xgb_probability", f"xgb_probability >= {BOOSTED_THRESHOLD}"
)
RULES = Detector("rules", "rule_flags_count", f"rule_flags_count >= {MIN_RULE_FLAGS}")
ENSEMBLE = Detector("ensemble", "ensemble_score", "ensemble_prediction = 1")

MODELS = (FOREST, BOOSTED, ENSEMBLE)
ALL_DETECTORS = (FOREST, BOOSTED, RULES, ENSEMBLE)
