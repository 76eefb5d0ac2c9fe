-- uses: saved_boosted_scores, input_values, what_if_points, what_if_margins
WITH cases AS MATERIALIZED (
    SELECT claim_id, changed, value AS raw_value, step, what_if_margins.margin < -1e-12 AS clears,
           1 / (1 + exp(-what_if_margins.margin)) AS probability
    FROM saved_boosted_scores JOIN what_if_margins USING (claim_id) JOIN input_values USING (claim_id)
    WHERE xgb_prediction = 1 AND feature = changed
), nearest AS (
    SELECT claim_id, changed AS feature, raw_value, min(probability) AS lowest_probability,
           min([abs(feature_value - raw_value), feature_value, probability]) FILTER (clears) AS tipping
    FROM cases JOIN what_if_points USING (changed, step)
    GROUP BY claim_id, changed, raw_value
)
SELECT claim_id, feature, raw_value, tipping[2] AS tipping_value, tipping[3] AS tipping_probability, lowest_probability
FROM nearest
