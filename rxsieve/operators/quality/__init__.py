"""Data quality checks for raw tables, the feature table and scored tables."""
