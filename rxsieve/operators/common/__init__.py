"""Skew-resistant joins, ranks and window functions for data with hot keys."""
