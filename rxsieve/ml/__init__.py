"""Spark ML pipeline stages for the features and models, with standard support for tuning, saving and loading."""
