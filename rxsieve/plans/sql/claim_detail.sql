-- uses: scored_history, explanation_text
SELECT claim_id, service_date, drug_name, therapeutic_class, quantity, days_supply, total_cost, ensemble_score,
       xgb_probability, if_anomaly_score, rule_flags_count, risk_tier, is_anomaly, anomaly_type, explanation
FROM scored_history LEFT JOIN explanation_text USING (claim_id)
