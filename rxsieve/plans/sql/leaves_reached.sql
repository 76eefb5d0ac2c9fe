-- uses: input_values
WITH RECURSIVE walk AS (
    SELECT claim_id, node_id FROM claims JOIN model_nodes ON node_depth = 0
    UNION ALL
    SELECT claim_id, CASE WHEN value <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) LEFT JOIN input_values USING (claim_id, feature)
    WHERE NOT is_leaf
)
SELECT claim_id, model_name, node_depth, leaf_value, cover FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf
