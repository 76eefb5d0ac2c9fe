-- uses: leaves_reached
SELECT claim_id,
       sum(leaf_value) AS margin,
       1 / (1 + exp(-margin)) AS xgb_probability,
       (xgb_probability >= 0.5)::INT AS xgb_prediction
FROM leaves_reached
WHERE model_name = 'boosted'
GROUP BY claim_id
