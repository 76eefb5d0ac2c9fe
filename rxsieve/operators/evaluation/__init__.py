"""Evaluation of scores and flags against ground-truth labels."""
