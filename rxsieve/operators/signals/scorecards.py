"""Combine fraud detector signals per claim, pharmacy, member and labelled anomaly type."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.claims import has_status, is_controlled
from rxsieve.functions.numeric import (
    any_of,
    indicator,
    money_sum,
    safe_divide,
    fraction_where,
)
from rxsieve.operators.common.joins import join_lookup
from rxsieve.operators.common.trailing import WINDOW_DAYS, compute_trailing_totals
from rxsieve.operators.features.claim import with_drug_reference
from rxsieve.operators.features.totals import LINK_KEYS, MEMBER_CLASS_KEYS, PAIR_KEYS
from rxsieve.operators.signals.collusion import concentrated_prescribers
from rxsieve.operators.signals.duplication import duplicate_claims
from rxsieve.operators.signals.formulary import generic_alternatives
from rxsieve.operators.signals.phantom import (
    billing_spikes,
    is_mismatched,
    no_condition_history,
    with_diagnosis_problem,
)
from rxsieve.operators.signals.pricing import is_overpriced
from rxsieve.operators.signals.quantity import is_inflated
from rxsieve.operators.signals.refills import (
    is_early_refill,
    find_overlapping_fills,
    with_previous_fill,
)
from rxsieve.operators.signals.shopping import (
    MIN_PHARMACIES,
    MIN_PRESCRIBERS,
    doctor_shopping,
    from_many_prescribers,
    pharmacy_shopping,
)
from rxsieve.sources.folders import materialize


def _join_detector_counts(
    key: str, base_df: DataFrame, *detector_counts: DataFrame
) -> DataFrame:
    """Left join per-key detector counts onto ``base_df``, filling nulls with 0."""
    return reduce(
        lambda acc, counts: acc.join(counts, key, "left"), detector_counts, base_df
    ).fillna(0)


def _get_multi_prescriber_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Materialize claims where the member has multiple prescribers for the therapeutic class.

    Only these claims can trigger the doctor shopping or therapeutic duplication detectors.
    """
    return materialize(
        from_many_prescribers(claims, 2).select(
            *LINK_KEYS, "ndc", "service_date", *columns
        )
    )


def _build_claim_flags(
    claims: DataFrame,
    multi_prescriber_claims: DataFrame,
    drugs: DataFrame,
    class_diagnosis: DataFrame,
    passthrough_column: str,
    **extra_hits: DataFrame,
) -> DataFrame:
    """Return ``passthrough_column`` and a 0/1 flag per detector for each claim.

    Each DataFrame in ``extra_hits`` holds the distinct join keys flagged by an additional detector.
    """
    hits_by_detector = {
        "concentrated_prescriber": concentrated_prescribers(claims).select(PAIR_KEYS),
        "doctor_shopping": doctor_shopping(multi_prescriber_claims).select(
            *MEMBER_CLASS_KEYS, "service_date"
        ),
        **extra_hits,
    }
    keys = dict.fromkeys(
        [
            passthrough_column,
            *(key for hits in hits_by_detector.values() for key in hits.columns),
        ]
    )
    conditions = {
        "inflated_quantity": is_inflated(),
        "over_awp": is_overpriced(),
        "diagnosis_mismatch": is_mismatched(),
    }
    enriched = with_diagnosis_problem(
        with_drug_reference(with_previous_fill(claims), drugs), class_diagnosis
    )
    flags = {
        name: indicator(condition)
        for name, condition in (
            conditions | {"early_refill": is_early_refill()}
        ).items()
    }
    # Prune to keys and flags before joining. Joins on claim_id run last so that they share one shuffle.
    enriched = enriched.select(
        *keys, *(flag.alias(name) for name, flag in flags.items())
    )
    for name, hits in sorted(
        hits_by_detector.items(), key=lambda item: item[1].columns == ["claim_id"]
    ):
        enriched = join_lookup(enriched, hits.withColumn(name, lit(True)), hits.columns)
    return enriched.select(
        passthrough_column,
        *flags,
        *(indicator(col(name)).alias(name) for name in hits_by_detector),
    )


def build_claim_pattern_flags(
    claims: DataFrame,
    drugs: DataFrame,
    class_diagnosis: DataFrame,
    members: DataFrame,
    condition_class: DataFrame,
) -> DataFrame:
    """Return twelve 0/1 detector flags per claim and their sum as ``pattern_count``. Does not use labels."""
    spikes = billing_spikes(claims).filter(col("grain") == "date")
    multi_prescriber_claims = _get_multi_prescriber_claims(claims, "claim_id")
    extra_hits = {
        "therapeutic_duplication": duplicate_claims(
            multi_prescriber_claims, "claim_id"
        ).select("claim_id"),
        "billing_spike": spikes.select(
            "pharmacy_id", col("period_key").try_cast("date").alias("service_date")
        ),
        "brand_with_generic": generic_alternatives(drugs).select("ndc"),
        "pharmacy_shopping": pharmacy_shopping(claims).select(
            "member_id", "service_date"
        ),
        "overlapping_fill": find_overlapping_fills(claims).select("claim_id"),
        "no_condition_history": no_condition_history(
            claims, members, condition_class
        ).select("claim_id"),
    }
    flags = _build_claim_flags(
        claims,
        multi_prescriber_claims,
        drugs,
        class_diagnosis,
        "claim_id",
        **extra_hits,
    )
    return flags.withColumn(
        "pattern_count", sum(map(col, flags.drop("claim_id").columns))
    )


def build_pharmacy_audit_scorecard(
    claims: DataFrame, drugs: DataFrame, class_diagnosis: DataFrame
) -> DataFrame:
    """Return each pharmacy's rates for four billing signals and the plan-paid total of claims that trigger any."""
    signals = {
        "diagnosis_mismatch_rate": is_mismatched(),
        "brand_with_generic_rate": col("generic_options").isNotNull(),
        "over_awp_rate": is_overpriced(),
        "inflated_quantity_rate": is_inflated(),
    }
    is_suspect = any_of(signals.values())
    enriched = with_diagnosis_problem(
        with_drug_reference(claims, drugs), class_diagnosis
    )
    return (
        join_lookup(enriched, generic_alternatives(drugs), "ndc")
        .groupBy("pharmacy_id")
        .agg(
            count("*").alias("total_claims"),
            *(
                fraction_where(condition).alias(name)
                for name, condition in signals.items()
            ),
            count_if(is_suspect).alias("suspect_claims"),
            money_sum(when(is_suspect & has_status("paid"), col("plan_paid"))).alias(
                "suspect_plan_paid"
            ),
        )
    )


def build_member_abuse_scorecard(claims: DataFrame) -> DataFrame:
    """Return each member's abuse metrics and the number that reach their thresholds.

    The metrics are peak prescriber and pharmacy counts in a trailing window, duplicated classes and early refills.
    """

    def compute_max_trailing_distinct(
        df: DataFrame, keys: list[str], input_column: str, output_column: str
    ) -> DataFrame:
        trailing_counts = compute_trailing_totals(
            df, keys, WINDOW_DAYS, distinct={"sources": input_column}
        )
        return trailing_counts.groupBy("member_id").agg(
            F.max("sources").alias(output_column)
        )

    # Most members have one prescriber per class. Those claims need no windowing and cannot be therapeutic duplicates.
    multi_prescriber_claims = _get_multi_prescriber_claims(claims)
    duplicate_class_count = count_distinct("therapeutic_class").alias(
        "duplicate_class_count"
    )
    scorecard = _join_detector_counts(
        "member_id",
        claims.groupBy("member_id").agg(
            count("*").alias("total_claims"),
            fraction_where(is_controlled()).alias("controlled_ratio"),
            indicator(count("therapeutic_class") > 0).alias("has_class"),
        ),
        compute_max_trailing_distinct(
            multi_prescriber_claims,
            MEMBER_CLASS_KEYS,
            "prescriber_id",
            "max_class_prescribers_90d",
        ),
        compute_max_trailing_distinct(
            claims, ["member_id"], "pharmacy_id", "max_pharmacies_90d"
        ),
        duplicate_claims(multi_prescriber_claims)
        .groupBy("member_id")
        .agg(duplicate_class_count),
        with_previous_fill(claims)
        .filter(is_early_refill())
        .groupBy("member_id")
        .agg(count("*").alias("early_refill_count")),
    ).withColumn(
        "max_class_prescribers_90d", greatest("max_class_prescribers_90d", "has_class")
    )
    signals = (
        col("max_class_prescribers_90d") >= MIN_PRESCRIBERS,
        col("max_pharmacies_90d") >= MIN_PHARMACIES,
        col("duplicate_class_count") > 0,
        col("early_refill_count") > 0,
    )
    return scorecard.withColumn(
        "signal_count", sum(indicator(signal) for signal in signals)
    ).drop("has_class")


def compute_signal_yield_by_type(
    claims: DataFrame, drugs: DataFrame, class_diagnosis: DataFrame
) -> DataFrame:
    """Compute each anomaly type's hit rate and share of total hits for each of seven detectors."""
    labelled = claims.fillna({"anomaly_type": "none"})
    flag_by_signal = {
        "inflated_quantities": "inflated_quantity",
        "cost_over_awp": "over_awp",
        "diagnosis_mismatches": "diagnosis_mismatch",
        "early_refills": "early_refill",
        "concentrated_prescribers": "concentrated_prescriber",
        "doctor_shopping_90d": "doctor_shopping",
    }
    multi_prescriber_claims = _get_multi_prescriber_claims(labelled, "anomaly_type")
    grouped_flags = _build_claim_flags(
        labelled, multi_prescriber_claims, drugs, class_diagnosis, "anomaly_type"
    ).groupBy("anomaly_type")
    grouped_duplicates = duplicate_claims(
        multi_prescriber_claims, "anomaly_type"
    ).groupBy("anomaly_type")
    counts_by_type = _join_detector_counts(
        "anomaly_type",
        grouped_flags.agg(
            count("*").alias("claim_count"),
            *(F.sum(flag).alias(name) for name, flag in flag_by_signal.items()),
        ),
        grouped_duplicates.agg(count("*").alias("therapeutic_duplication")),
    )
    signals = [*flag_by_signal, "therapeutic_duplication"]
    unpivoted_signals = explode_variants(
        "signal_name", {name: {"hit_count": col(name)} for name in signals}
    )
    return counts_by_type.select(
        unpivoted_signals, "anomaly_type", "claim_count"
    ).select(
        "signal_name",
        "anomaly_type",
        "claim_count",
        "hit_count",
        safe_divide("hit_count", "claim_count").alias("hit_rate"),
        safe_divide(
            "hit_count", F.sum("hit_count").over(Window.partitionBy("signal_name"))
        ).alias("share_of_hits"),
    )
