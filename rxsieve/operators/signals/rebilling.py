"""Detect rejected or reversed claims that were rebilled, possibly at another pharmacy or a higher cost."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from rxsieve.functions.claims import has_status
from rxsieve.operators.common.asof import asof_join
from rxsieve.operators.signals.refills import MEMBER_DRUG_KEYS

REBILLING_DAYS = 14

_COMPARISON_COLUMNS = ("claim_id", "service_date", "pharmacy_id", "total_cost")


def find_rebilled_claims(claims: DataFrame, days: int = REBILLING_DAYS) -> DataFrame:
    """Match each rejected or reversed claim to the member's next paid claim for the same drug within ``days``.

    Same-day claims match, and ties on date go to the highest claim id. The comparison columns are null
    when there is no match.
    """
    failed_claims = claims.filter(has_status("rejected") | has_status("reversed"))
    paid_columns = (col(name).alias(f"paid_{name}") for name in _COMPARISON_COLUMNS)
    paid_claims = claims.filter(has_status("paid")).select(
        *MEMBER_DRUG_KEYS, *paid_columns
    )
    options = {"direction": "forward", "tolerance": timedelta(days)}
    return asof_join(
        failed_claims,
        paid_claims,
        MEMBER_DRUG_KEYS,
        "service_date",
        "paid_service_date",
        **options,
    ).select(
        "claim_id",
        *MEMBER_DRUG_KEYS,
        "claim_status",
        "paid_claim_id",
        datediff("paid_service_date", "service_date").alias("days_later"),
        (col("paid_pharmacy_id") != col("pharmacy_id")).alias("at_other_pharmacy"),
        (col("paid_total_cost") - col("total_cost")).alias("cost_increase"),
    )
