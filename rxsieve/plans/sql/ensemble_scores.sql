-- uses: scored_history
SELECT claim_id, rule_score, ensemble_score, flagged::INT AS ensemble_prediction, risk_tier FROM scored_history
