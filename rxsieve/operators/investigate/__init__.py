"""Metrics and listings for the investigator pages."""
