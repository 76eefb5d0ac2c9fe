"""Risk tiers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from rxsieve.functions.numeric import as_column

# Lower and upper score bounds of each tier, ordered from highest to lowest risk.
RISK_TIERS = {
    "Critical": (0.8, 1.01),
    "High": (0.6, 0.8),
    "Medium": (0.3, 0.6),
    "Low": (-0.01, 0.3),
}

# Scores are compared at this precision, so that floating-point noise never affects a flag, tier or rank.
SCORE_DECIMALS = 9


def risk_tier(score: Column | str) -> Column:
    """Map an ensemble score to its risk tier. Upper bounds are inclusive; out-of-range scores map to null."""
    value = as_column(score)
    return coalesce(
        *(
            when((value > low) & (value <= high), tier)
            for tier, (low, high) in RISK_TIERS.items()
        )
    )


def probability_tier(probability: Column | str) -> Column:
    """Map a what-if probability to its risk tier. Unlike in ``risk_tier``, lower bounds are inclusive."""
    value = as_column(probability)
    return coalesce(
        *(when(value >= low, tier) for tier, (low, _) in RISK_TIERS.items())
    )
