"""Adjudication rules: fixed threshold checks applied to each claim."""

import operator
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, count_if, lit

from rxsieve.functions.arrays import explode_variants
from rxsieve.functions.claims import is_after_hours
from rxsieve.functions.numeric import indicator


@dataclass(frozen=True)
class Rule:
    """A comparison of ``feature`` with ``threshold``. Falls back to the 0/1 ``signal`` if the feature is missing."""

    feature: str
    compare: Callable[[Column, float], Column]
    threshold: float
    signal: str | None = None

    def fires(self, available: Mapping[str, Column], threshold: float) -> Column:
        """Build the rule's condition from the available columns; false if neither feature nor signal is present."""
        if self.feature in available:
            return self.compare(available[self.feature], threshold)
        return available[self.signal] == 1 if self.signal in available else lit(False)


# The standard rules with their default thresholds.
RULES = {
    "rule_high_mme": Rule("opioid_mme_daily", operator.gt, 90.0),
    "rule_presc_concentration": Rule("pair_presc_exclusivity", operator.gt, 0.60),
    "rule_high_cost": Rule("cost_vs_awp_ratio", operator.gt, 3.0),
    "rule_high_quantity": Rule("quantity_vs_typical", operator.gt, 3.0),
    "rule_doctor_shopping": Rule(
        "member_class_unique_prescribers", operator.ge, 3, "doctor_shopping_signal"
    ),
    "rule_pharmacy_shopping": Rule(
        "member_unique_pharmacies", operator.ge, 3, "pharmacy_shopping_signal"
    ),
    "rule_ds_mismatch": Rule("days_supply_qty_mismatch", operator.gt, 0.5),
    "rule_high_refill": Rule("refill_number", operator.ge, 6),
    "rule_high_dispensing_fee": Rule("dispensing_fee", operator.gt, 15.0),
    "rule_after_hours": Rule("is_after_hours", operator.ge, 1),
}

# Rules that apply only when explicitly enabled.
OPTIONAL_RULES = {
    "rule_pharmacy_controlled": Rule("pharm_controlled_ratio", operator.gt, 0.40)
}

RULE_COLUMNS = (*RULES, "rule_flags_count")


def _build_rule_conditions(
    columns: Collection[str], thresholds: Mapping[str, float], enable: Collection[str]
) -> dict[str, Column]:
    active_rules = {
        **RULES,
        **{name: rule for name, rule in OPTIONAL_RULES.items() if name in enable},
    }
    if unknown := {*thresholds, *enable} - set(active_rules):
        raise ValueError(f"unknown or inactive rules: {', '.join(sorted(unknown))}")
    input_columns = {
        name for rule in active_rules.values() for name in (rule.feature, rule.signal)
    }
    available = {name: col(name) for name in columns if name in input_columns}
    if "submit_hour" in columns:
        available.setdefault("is_after_hours", indicator(is_after_hours()))
    return {
        name: rule.fires(available, thresholds.get(name, rule.threshold))
        for name, rule in active_rules.items()
    }


def with_rules(
    features: DataFrame,
    thresholds: Mapping[str, float] | None = None,
    enable: Collection[str] = (),
) -> DataFrame:
    """Add or replace a 0/1 column per rule, and their sum as ``rule_flags_count``.

    ``thresholds`` overrides defaults by rule name; ``enable`` lists the optional rules to apply.
    """
    flags = {
        name: indicator(condition)
        for name, condition in _build_rule_conditions(
            features.columns, thresholds or {}, enable
        ).items()
    }
    # The lambda also stops whole-stage codegen from fusing this projection with the upstream joins. The fused
    # method would exceed the JVM's 8,000-byte JIT compilation limit and run several times slower.
    flag_count = aggregate(array(*flags), lit(0), lambda acc, flag: acc + flag)
    return features.withColumns(flags).withColumn("rule_flags_count", flag_count)


def compare_thresholds(
    features: DataFrame, thresholds: Mapping[str, float], enable: Collection[str] = ()
) -> DataFrame:
    """Count the claims and labelled anomalies each rule flags with default and overridden settings, in one pass."""
    conditions_by_config = {
        "default": _build_rule_conditions(features.columns, {}, ()),
        "override": _build_rule_conditions(features.columns, thresholds, enable),
    }
    counts: dict[str, dict[str, Column]] = {
        name: {} for name in conditions_by_config["override"]
    }
    for config_name, conditions in conditions_by_config.items():
        for name, rule_counts in counts.items():
            condition = conditions.get(name, lit(False))
            rule_counts[f"{config_name}_hits"] = count_if(condition)
            rule_counts[f"{config_name}_anomalies"] = count_if(
                condition & col("is_anomaly")
            )
    return features.agg(explode_variants("rule_name", counts))
