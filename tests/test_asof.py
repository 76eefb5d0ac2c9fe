"""Tests that the as-of join matches a brute-force search and point-in-time profiles do not leak future data."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from rxsieve.operators.common import ordered
from rxsieve.operators.signals.rebilling import find_rebilled_claims
from tests.building import make_claim, make_df


@pytest.fixture
def largest_slice(monkeypatch):
    """Return a function that reports the row count of the largest window partition after a single join."""
    calls = []
    original_scan = ordered.scan_small_groups
    monkeypatch.setattr(
        ordered,
        "scan_small_groups",
        lambda *args: calls.append(args[:2]) or original_scan(*args),
    )

    def get_max_partition_size():
        ((df, keys),) = calls
        return df.groupBy(keys).count().agg(F.max("count")).first()[0]

    return get_max_partition_size


def test_failed_claim_matches_next_paid_claim_within_two_weeks(spark):
    claims = [
        make_claim("before", -1),
        make_claim("rejected", 0, claim_status="rejected"),
        make_claim("other drug", 1, ndc="N2"),
        make_claim("dearer", 14, pharmacy_id="P2", total_cost=50.0),
        make_claim("reversed", 20, claim_status="reversed"),
        *(make_claim(claim_id, 20) for claim_id in ("same day a", "same day b")),
        make_claim("given up", 21, claim_status="rejected"),
        make_claim("too late", 36),
    ]
    assert {
        row.claim_id: row[4:]
        for row in find_rebilled_claims(make_df(spark, "claims", claims)).collect()
    } == {
        "rejected": ("dearer", 14, True, 18.0),
        "reversed": ("same day b", 0, False, 0.0),
        "given up": (None, None, None, None),
    }


def reference_profile(claim, claims):
    def get_prior_claims(key):
        return [
            row
            for row in claims
            if row[key] == claim[key] and row["service_date"] < claim["service_date"]
        ]

    def count_distinct(rows, key):
        return len({row[key] for row in rows})

    def compute_controlled_rate(rows):
        return fmean(row["dea_schedule"] != "NONE" for row in rows) if rows else None

    def build_provider_profile(key, counterparty_key, *measures):
        if not get_prior_claims(key):
            return [None] * 8
        latest_date = max(row["service_date"] for row in get_prior_claims(key))
        rows = [
            row
            for row in get_prior_claims(key)
            if (latest_date - row["service_date"]).days < 90
        ]
        counts = (
            len(rows),
            count_distinct(rows, "member_id"),
            count_distinct(rows, counterparty_key),
        )
        avg_cost = fmean(row["total_cost"] for row in rows)
        return [
            latest_date,
            *counts,
            avg_cost,
            compute_controlled_rate(rows),
            *(measure(rows) for measure in measures),
        ]

    prescriber_profile = build_provider_profile(
        "prescriber_id",
        "pharmacy_id",
        lambda rows: fmean(row["service_date"].weekday() >= 5 for row in rows),
        lambda rows: max(
            fmean(row["pharmacy_id"] == pharmacy_id for row in rows)
            for pharmacy_id in {r["pharmacy_id"] for r in rows}
        ),
    )
    pharmacy_profile = build_provider_profile(
        "pharmacy_id",
        "prescriber_id",
        lambda rows: fmean(row["claim_status"] == "reversed" for row in rows),
        lambda rows: fmean(not 8 <= row["submit_hour"] <= 18 for row in rows),
    )
    recent_claims = [
        row
        for row in get_prior_claims("member_id")
        if (claim["service_date"] - row["service_date"]).days <= 90
    ]
    member_profile = (
        count_distinct(recent_claims, "prescriber_id"),
        count_distinct(recent_claims, "pharmacy_id"),
        compute_controlled_rate(recent_claims),
    )
    return (
        claim["claim_id"],
        claim["service_date"],
        *prescriber_profile,
        *pharmacy_profile,
        *member_profile,
    )
