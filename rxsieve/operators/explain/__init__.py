"""Explainability for the classifier's claim scores."""
