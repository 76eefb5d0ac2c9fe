-- uses: input_values, what_if_points
WITH RECURSIVE branches AS MATERIALIZED (
    SELECT node_id, feature, threshold, feature IN (SELECT changed FROM what_if_points) AS can_change,
           unnest([true, false]) AS goes_left, unnest([left_id, right_id]) AS child_id
    FROM model_nodes
    WHERE model_name = 'boosted' AND NOT is_leaf
), tests_above AS (
    SELECT child_id AS node_id, feature, threshold, goes_left FROM branches
    UNION ALL
    SELECT child_id, tests_above.* EXCLUDE (node_id) FROM tests_above JOIN branches USING (node_id)
), steps AS MATERIALIZED (
    SELECT DISTINCT changed, step FROM what_if_points
), steps_to AS (
    SELECT node_id, changed, step
    FROM tests_above JOIN steps ON changed = feature
    GROUP BY ALL
    HAVING bool_and(goes_left = (step <= threshold))
), walk AS (
    -- A claim may leave its own path at the tests of one feature, which is then the changed one.
    SELECT claim_id, NULL::VARCHAR AS changed, node_id
    FROM claims, model_nodes
    WHERE model_name = 'boosted' AND node_depth = 0
    UNION ALL
    SELECT claim_id, if(goes_left = (value <= threshold), changed, feature), child_id
    FROM walk JOIN branches USING (node_id) JOIN input_values USING (claim_id, feature)
    WHERE goes_left = (value <= threshold) OR can_change AND coalesce(changed, feature) = feature
), leaves AS MATERIALIZED (
    SELECT claim_id, changed, node_id, tree_id, leaf_value FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf
), own_leaves AS (
    SELECT claim_id, tree_id, leaf_value AS own_value FROM leaves WHERE changed IS NULL
), shifts AS (
    SELECT claim_id, changed, step, sum(leaf_value - own_value) AS shift
    FROM leaves JOIN own_leaves USING (claim_id, tree_id) JOIN steps_to USING (node_id, changed)
    GROUP BY ALL
)
SELECT claim_id, changed, step, own_margin + coalesce(shift, 0) AS margin
FROM (SELECT claim_id, sum(own_value) AS own_margin FROM own_leaves GROUP BY claim_id)
CROSS JOIN steps
LEFT JOIN shifts USING (claim_id, changed, step)
