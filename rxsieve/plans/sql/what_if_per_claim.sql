-- uses: saved_boosted_scores, input_values
WITH RECURSIVE normal (changed, normal_value) AS (
    VALUES ('cost_vs_awp_ratio', 1), ('quantity_vs_typical', 1), ('doctor_shopping_signal', 0),
           ('pharmacy_shopping_signal', 0), ('rule_flags_count', 0), ('opioid_mme_daily', 0),
           ('is_controlled', 0), ('is_after_hours', 0)
), cases AS (
    SELECT claim_id, changed, normal_value, value AS raw_value, xgb_probability
    FROM saved_boosted_scores JOIN input_values USING (claim_id) JOIN normal ON changed = feature
    WHERE xgb_probability >= 0.5
), walk AS (
    SELECT cases.*, node_id FROM cases JOIN model_nodes ON node_depth = 0 AND model_name = 'boosted'
    UNION ALL
    SELECT walk.* EXCLUDE (node_id),
           CASE WHEN if(feature = changed, normal_value, value) <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) LEFT JOIN input_values USING (claim_id, feature)
    WHERE NOT is_leaf
)
SELECT claim_id, changed AS feature, raw_value, xgb_probability,
       1 / (1 + exp(-sum(leaf_value))) AS changed_probability,
       changed_probability >= 0.5 AS still_flagged
FROM walk JOIN model_nodes USING (node_id)
WHERE is_leaf
GROUP BY claim_id, changed, raw_value, xgb_probability
