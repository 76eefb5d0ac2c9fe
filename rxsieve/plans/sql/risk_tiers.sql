SELECT *
FROM (VALUES ('Critical', 1, 0.8e0, 1.01e0), ('High', 2, 0.6e0, 0.8e0), ('Medium', 3, 0.3e0, 0.6e0),
             ('Low', 4, -0.01e0, 0.3e0)) AS tiers (risk_tier, tier_rank, above, up_to)
