-- uses: scored_history, ranked_contributions
SELECT claim_id,
       row_number() OVER (ORDER BY ensemble_score DESC, claim_id)::INT AS queue_rank,
       service_date, drug_name, therapeutic_class, quantity, days_supply, total_cost, ensemble_score,
       xgb_probability, if_anomaly_score, rule_flags_count, risk_tier, is_anomaly, anomaly_type,
       feature AS top_feature, contribution AS top_contribution
FROM scored_history LEFT JOIN (SELECT * FROM ranked_contributions WHERE contribution_rank = 1) USING (claim_id)
WHERE flagged
QUALIFY queue_rank <= 200
