-- uses: saved_forest_scores, saved_boosted_scores, business_rules, risk_tiers
WITH frozen AS (
    SELECT claim_id, greatest(0, least(1, (raw_score - 0.35) / 0.40)) AS if_anomaly_score FROM saved_forest_scores
), blended AS (
    SELECT claim_id, if_anomaly_score, xgb_probability, rule_flags_count,
           rule_flags_count / 10 AS rule_score,
           round(0.25 * if_anomaly_score + 0.55 * xgb_probability + 0.20 * rule_score, 9) AS ensemble_score,
           (ensemble_score >= 0.5)::INT AS ensemble_prediction
    FROM frozen JOIN saved_boosted_scores USING (claim_id) JOIN business_rules USING (claim_id)
)
SELECT blended.*, risk_tier FROM blended LEFT JOIN risk_tiers ON ensemble_score > above AND ensemble_score <= up_to
