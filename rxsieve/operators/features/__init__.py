"""Per-claim features, entity profiles, network features and business rules."""
