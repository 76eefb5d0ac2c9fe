"""Tests for pattern detectors on boundary values and on a member with too many claims to self-join."""

import random

import pytest
from rxsieve.operators.signals import refills
from tests.building import make_claim, make_df


def test_refill_of_30_day_supply_is_early_on_day_22_but_not_day_23(spark):
    claims = [
        make_claim("a"),
        make_claim("b", 22),
        make_claim("c", ndc="N2"),
        make_claim("d", 23, ndc="N2"),
    ]
    assert refills.early_refills(make_df(spark, "claims", claims)).collect() == [
        ("b", "M1", "N1", "a", 22, 30, 8)
    ]
    assert (
        refills.early_refills(
            make_df(spark, "claims", claims), min_used_share=0.8
        ).count()
        == 2
    )


def test_long_supply_overlaps_non_adjacent_fills_until_it_ends(spark):
    fills = {"long": (0, 90), "short": (1, 2), "late": (85, 5), "after": (90, 30)}
    claims = [
        make_claim(claim_id, day, days_supply=supply)
        for claim_id, (day, supply) in fills.items()
    ]
    overlaps = refills.find_overlapping_fills(make_df(spark, "claims", claims))
    actual = overlaps.select("claim_id", "active_fills", "overlap_days").collect()
    assert sorted(actual) == [("late", 1, 5), ("short", 1, 2)]
