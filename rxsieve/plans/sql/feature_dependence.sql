SELECT DISTINCT main.claim_id, main.raw_value AS feature_value, main.contribution, other.raw_value AS interaction_value
FROM contributions main
LEFT JOIN contributions other ON other.claim_id = main.claim_id AND other.feature = 'is_controlled'
WHERE main.feature = 'quantity_vs_typical'
