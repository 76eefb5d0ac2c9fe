-- uses: scored_history
SELECT is_anomaly, anomaly_type,
       unnest(['forest', 'boosted', 'rules', 'ensemble']) AS model_name,
       unnest([if_prediction = 1, xgb_probability >= 0.5, rule_flags_count >= 2, flagged]) AS positive,
       unnest([if_anomaly_score, xgb_probability, rule_flags_count, ensemble_score]) AS score
FROM scored_history
