"""DataFrame transformations, grouped by type of analysis."""
