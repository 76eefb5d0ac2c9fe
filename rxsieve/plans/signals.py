"""Jobs that run the fraud pattern detectors on the tables in a data folder.

``limits`` are forwarded to the underlying operator, which documents them and defines their defaults.
"""

from pyspark.sql import DataFrame, SparkSession

from rxsieve.operators.signals import (
    associates,
    collusion,
    duplication,
    formulary,
    phantom,
    pricing,
    quantity,
    rebilling,
    refills,
    scorecards,
    shopping,
)
from rxsieve.plans.inputs import PATTERN_SOURCES, read_scored
from rxsieve.sources.tables import read_table, read_tables


def inflated_quantities(
    spark: SparkSession, data_dir: str, **limits: float
) -> DataFrame:
    """Find claims that dispense more than three times the drug's typical quantity."""
    return quantity.inflated_quantities(
        *read_tables(spark, data_dir, "claims", "drug_reference"), **limits
    )


def daily_quantity_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each claim's units per day deviate from the norm for its drug."""
    return quantity.daily_quantity_deviation(read_table(spark, data_dir, "claims"))


def repeat_inflators(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find pharmacies that bill inflated quantities more than once."""
    return quantity.repeat_inflators(
        *read_tables(spark, data_dir, "claims", "drug_reference"), **limits
    )


def cost_over_awp(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find claims billed at more than 1.5 times the average wholesale price (AWP)."""
    return pricing.cost_over_awp(
        *read_tables(spark, data_dir, "claims", "drug_reference"), **limits
    )


def dispensing_fee_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each claim's dispensing fee across all claims."""
    return pricing.dispensing_fee_percentile(read_table(spark, data_dir, "claims"))


def pharmacy_type_peer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pharmacy's cost per claim with peers of the same type to expose compounding markups."""
    return pricing.pharmacy_type_peer_cost(
        *read_tables(spark, data_dir, "claims", "pharmacies")
    )


def brand_when_generic_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims for brand drugs that have a generic equivalent, along with the cheapest alternative."""
    return pricing.brand_when_generic_available(
        *read_tables(spark, data_dir, "claims", "drug_reference")
    )


def brand_generic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each brand drug with its generic equivalents and report how often each is billed."""
    return formulary.brand_generic_pairs(
        *read_tables(spark, data_dir, "drug_reference", "claims")
    )


def drugs_by_class(
    spark: SparkSession, data_dir: str, therapeutic_class: str | None = None
) -> DataFrame:
    """List drugs and their utilization by therapeutic class, optionally filtered to one class."""
    return formulary.drugs_by_class(
        *read_tables(spark, data_dir, "drug_reference", "claims"), therapeutic_class
    )


def concentrated_prescribers(
    spark: SparkSession, data_dir: str, **limits: float
) -> DataFrame:
    """Find prescribers who send more than half of their claims to one pharmacy."""
    return collusion.concentrated_prescribers(
        read_table(spark, data_dir, "claims"), **limits
    )


def collusion_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile prescriber-pharmacy pairs by controlled-substance share, night billing, volume and state mismatch."""
    return collusion.collusion_pair_profile(
        *read_tables(spark, data_dir, "claims", "prescribers", "pharmacies")
    )


def collusion_rings(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find rings of prescribers and pharmacies connected by a high concentration of controlled-substance claims."""
    return collusion.collusion_rings(read_table(spark, data_dir, "claims"), **limits)


def patient_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of each pharmacy's patients across states."""
    return collusion.patient_dispersion(
        *read_tables(spark, data_dir, "claims", "members", "pharmacies")
    )


def diagnosis_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose diagnosis is not expected for the drug's therapeutic class."""
    return phantom.diagnosis_mismatches(
        *read_tables(spark, data_dir, "claims", "class_diagnosis")
    )


def no_condition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose therapeutic class is not indicated for any of the member's chronic conditions."""
    return phantom.no_condition_history(
        *read_tables(spark, data_dir, "claims", "members", "condition_class")
    )


def billing_spikes(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find dates and days of the month on which a pharmacy bills far more than usual."""
    return phantom.billing_spikes(read_table(spark, data_dir, "claims"), **limits)


def specialty_match_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each prescriber's prescriptions that match their specialty."""
    return phantom.specialty_match_ratio(
        *read_tables(spark, data_dir, "claims", "prescribers", "specialty_class")
    )


def doctor_shopping_90d(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Find members who receive the same therapeutic class from five or more prescribers within 90 days."""
    return shopping.doctor_shopping(read_table(spark, data_dir, "claims"), **limits)


def pharmacy_shopping_90d(
    spark: SparkSession, data_dir: str, **limits: int
) -> DataFrame:
    """Find members who use three or more pharmacies within 90 days."""
    return shopping.pharmacy_shopping(read_table(spark, data_dir, "claims"), **limits)


def member_daily_mme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's average and peak daily opioid dose (MME), summing overlapping supplies."""
    return shopping.member_daily_mme(read_table(spark, data_dir, "claims"))


def therapeutic_duplication(
    spark: SparkSession, data_dir: str, **limits: int
) -> DataFrame:
    """Find claims whose member received another drug in the same class from another prescriber within 30 days."""
    return duplication.therapeutic_duplication(
        read_table(spark, data_dir, "claims"), **limits
    )


def duplicate_class_cost(
    spark: SparkSession, data_dir: str, **limits: int
) -> DataFrame:
    """Compute the cost of therapeutic duplication per member and class."""
    return duplication.duplicate_class_cost(
        read_table(spark, data_dir, "claims"), **limits
    )


def overlapping_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills made while the member still had a supply of the same therapeutic class."""
    return refills.find_overlapping_fills(read_table(spark, data_dir, "claims"))


def early_refills(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Find refills made before 75% of the previous supply was used."""
    return refills.early_refills(read_table(spark, data_dir, "claims"), **limits)


def refill_profile(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Profile the refill intervals for each member and drug."""
    return refills.build_refill_profile(read_table(spark, data_dir, "claims"), **limits)


def refill_acceleration(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Find members who refill a controlled drug at decreasing intervals."""
    return refills.detect_refill_acceleration(
        read_table(spark, data_dir, "claims"), **limits
    )


def fills_within_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills whose supply period contains additional fills of the same drug."""
    return refills.find_fills_within_supply(read_table(spark, data_dir, "claims"))


def rebilled_claims(spark: SparkSession, data_dir: str, **limits: int) -> DataFrame:
    """Match rejected and reversed claims to a subsequent paid claim for the same member and drug within 14 days."""
    return rebilling.find_rebilled_claims(
        read_table(spark, data_dir, "claims"), **limits
    )


def claim_pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each claim with the pattern detectors it triggers."""
    return scorecards.build_claim_pattern_flags(
        *read_tables(spark, data_dir, *PATTERN_SOURCES)
    )


def pharmacy_audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per pharmacy: phantom-billing, upcoding and quantity signals, and financial exposure."""
    tables = read_tables(spark, data_dir, "claims", "drug_reference", "class_diagnosis")
    return scorecards.build_pharmacy_audit_scorecard(*tables)


def member_abuse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member: controlled-substance share, shopping, therapeutic duplication and early refills."""
    return scorecards.build_member_abuse_scorecard(
        read_table(spark, data_dir, "claims")
    )


def signal_yield_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's detection rate per labelled pattern and its false positive rate on normal claims."""
    return scorecards.compute_signal_yield_by_type(
        *read_tables(spark, data_dir, "claims", "drug_reference", "class_diagnosis")
    )


def network_risk_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None, **limits: float
) -> DataFrame:
    """Compute each member's, prescriber's and pharmacy's own mean risk, and their risk including connected entities."""
    return associates.compute_network_risk(
        read_scored(spark, data_dir, scores_dir), **limits
    )
