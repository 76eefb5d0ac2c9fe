-- uses: saved_forest_scores, saved_boosted_scores, business_rules, risk_tiers
WITH blended AS (
    SELECT claim_id, service_date, member_id, prescriber_id, pharmacy_id, ndc, drug_name, therapeutic_class,
           quantity, days_supply, total_cost, is_anomaly, anomaly_type,
           if_anomaly_score, if_prediction, xgb_probability, xgb_prediction, rule_flags_count,
           rule_flags_count / greatest(1, max(rule_flags_count) OVER ()) AS rule_score,
           round(0.25 * if_anomaly_score + 0.55 * xgb_probability + 0.20 * rule_score, 9) AS ensemble_score,
           (ensemble_score >= 0.5)::INT AS ensemble_prediction
    FROM claims
    JOIN saved_forest_scores USING (claim_id)
    JOIN saved_boosted_scores USING (claim_id)
    JOIN business_rules USING (claim_id)
)
SELECT blended.*, risk_tier FROM blended LEFT JOIN risk_tiers ON ensemble_score > above AND ensemble_score <= up_to
