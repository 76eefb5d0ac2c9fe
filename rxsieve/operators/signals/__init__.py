"""Detectors for the known fraud patterns, and scorecards that combine them."""
