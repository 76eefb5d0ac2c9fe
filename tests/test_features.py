"""Tests for features and rules, using handcrafted claims with easily verified expected values."""

import math

import pytest

from rxsieve.operators.features import entities
from rxsieve.operators.features.claim import with_claim_features
from rxsieve.operators.features.rules import RULES, with_rules
from rxsieve.operators.features.table import Profiles, with_features
from rxsieve.operators.features.totals import to_claim_totals
from rxsieve.operators.models.inputs import Scaling, select_model_inputs
from rxsieve.operators.quality.derived import check_features
from rxsieve.sources.tables import create_literal_df
from tests.building import make_claim, make_df

DRUG = {"ndc": "N1", "awp": 1.0, "typical_quantity": 30, "typical_days_supply": 30}


def collect_by_key(df, key="claim_id"):
    return {row[key]: row for row in df.collect()}


def test_missing_reference_or_zero_divisor_gives_neutral_features(spark):
    claims = [
        make_claim("inflated", quantity=120, ingredient_cost=360.0, mme_factor=1.5),
        make_claim("unknown drug", ndc="N9", quantity=120),
        make_claim(
            "zeros",
            days_supply=0,
            total_cost=0.0,
            mme_factor=1.5,
            dea_schedule=None,
            therapeutic_class=None,
        ),
    ]
    rows = collect_by_key(
        with_claim_features(
            make_df(spark, "claims", claims), make_df(spark, "drug_reference", [DRUG])
        )
    )
    ratio_columns = (
        "cost_vs_awp_ratio",
        "quantity_vs_typical",
        "days_supply_qty_mismatch",
        "opioid_mme_daily",
    )
    assert [rows["inflated"][name] for name in ratio_columns] == [3.0, 4.0, 3.0, 6.0]
    assert [rows["unknown drug"][name] for name in ratio_columns] == [
        1.0,
        1.0,
        0.0,
        0.0,
    ]
    zeros = rows["zeros"]
    assert (zeros.opioid_mme_daily, zeros.plan_paid_ratio) == (0, 0)
    assert (zeros.is_controlled, zeros.cost_percentile) == (1, None)


def test_claim_features_accept_string_dates(spark):
    claims = make_df(spark, "claims", [make_claim("Saturday", 5)])
    string_date_claims = claims.withColumn(
        "service_date", claims.service_date.cast("string")
    )
    row = with_claim_features(
        string_date_claims, make_df(spark, "drug_reference", [DRUG])
    ).first()
    assert (row.service_month, row.service_dow, row.is_weekend) == (1, 5, 1)


def test_peer_zscore_is_null_without_peers_and_zero_without_variance(spark):
    costs = {
        "alone": [9.0],
        "equal1": [0.1] * 3,
        "equal2": [0.1],
        "low": [1.0],
        "high": [2.0, 4.0],
        "unknown": [5.0],
    }
    specialties = {"alone": "A", "equal1": "B", "equal2": "B", "low": "C", "high": "C"}
    claims = [
        make_claim("C", prescriber_id=name, total_cost=cost)
        for name in costs
        for cost in costs[name]
    ]
    prescribers = [
        {"prescriber_id": name, "specialty": specialty}
        for name, specialty in specialties.items()
    ]
    claim_totals = to_claim_totals(make_df(spark, "claims", claims))
    profile = entities.build_prescriber_profiles(
        claim_totals, make_df(spark, "prescribers", prescribers)
    )
    assert dict(
        profile.select("prescriber_id", "presc_cost_peer_zscore").collect()
    ) == pytest.approx(
        {
            "alone": None,
            "equal1": 0,
            "equal2": 0,
            "low": -math.sqrt(0.5),
            "high": math.sqrt(0.5),
            "unknown": None,
        }
    )


@pytest.fixture(scope="module")
def known_claims(spark):
    return make_df(
        spark,
        "claims",
        [
            make_claim("C1"),
            make_claim("C2", prescriber_id="D2", pharmacy_id="P2", dea_schedule="II"),
        ],
    )


@pytest.fixture(scope="module")
def profiles(spark, known_claims):
    return Profiles.build(
        known_claims,
        make_df(spark, "prescribers", []),
        make_df(spark, "pharmacies", []),
    )


def test_new_claims_join_all_matching_profiles(spark, profiles):
    new_claims = [
        make_claim("new pair", pharmacy_id="P2", therapeutic_class="OTHER"),
        make_claim("stranger", prescriber_id="D9", member_id="M9"),
    ]
    claims = make_df(spark, "claims", new_claims)
    rows = collect_by_key(
        with_features(
            claims, make_df(spark, "drug_reference", [DRUG]), profiles.covering(claims)
        )
    )
    profile_columns = (
        "pair_claim_count",
        "presc_total_claims",
        "pharm_controlled_ratio",
        "member_total_claims",
    )
    assert [rows["new pair"][name] for name in profile_columns] == [None, 1, 1.0, 2]
    assert [rows["stranger"][name] for name in profile_columns] == [
        None,
        None,
        0.0,
        None,
    ]


def test_feature_checks_count_missing_and_duplicate_claims(
    spark, known_claims, profiles
):
    subset = with_features(
        known_claims, make_df(spark, "drug_reference", [DRUG]), profiles
    ).filter("claim_id = 'C1'")
    failed = check_features(subset.union(subset), known_claims).filter("not passed")
    assert failed.collect() == [("preserved", "is_anomaly", 2, False)]


@pytest.fixture(scope="module")
def few_inputs(spark):
    schema = "refill_number int, submit_hour int, doctor_shopping_signal int, pharm_controlled_ratio double"
    return create_literal_df(spark, [(5, 23, 1, 0.5)], schema)


def get_triggered_rules(df):
    row = df.first().asDict()
    return {
        name for name, value in row.items() if name.startswith("rule_") and value == 1
    }, row["rule_flags_count"]


def test_rules_fall_back_to_available_columns(few_inputs):
    assert get_triggered_rules(with_rules(few_inputs)) == (
        {"rule_doctor_shopping", "rule_after_hours"},
        2,
    )
    assert set(RULES) <= set(with_rules(few_inputs).columns)


def test_rules_are_idempotent(few_inputs):
    first_pass = with_rules(few_inputs)
    assert with_rules(first_pass).collect() == first_pass.collect()


def test_thresholds_can_be_overridden_per_rule(few_inputs):
    rules = with_rules(
        few_inputs, {"rule_high_refill": 5}, enable=["rule_pharmacy_controlled"]
    )
    expected = {
        "rule_doctor_shopping",
        "rule_after_hours",
        "rule_high_refill",
        "rule_pharmacy_controlled",
    }
    assert get_triggered_rules(rules) == (expected, 4)


def test_rejects_unknown_rule_name(few_inputs):
    with pytest.raises(ValueError, match="rule_high_refills"):
        with_rules(few_inputs, {"rule_high_refills": 5})


def test_model_inputs_are_cleaned_then_standardised_and_missing_features_skipped(spark):
    rows = [(None, 0.1, None), (math.nan, 0.1, 1), (-math.inf, 0.1, 0), (-4.0, 0.1, 1)]
    inputs = select_model_inputs(
        create_literal_df(
            spark,
            rows,
            "cost_percentile double, plan_paid_ratio double, is_weekend int",
        )
    )
    scaling = Scaling.fit(inputs)
    assert scaling.features == ["is_weekend", "cost_percentile", "plan_paid_ratio"]
    assert (scaling.means, scaling.deviations) == (
        pytest.approx([0.5, -1, 0.1]),
        [0.5, pytest.approx(math.sqrt(3)), 0],
    )
    assert inputs.select(scaling.columns()).collect()[-1] == pytest.approx(
        (1, -math.sqrt(3), 0)
    )
