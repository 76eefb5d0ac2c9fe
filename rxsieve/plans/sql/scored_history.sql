-- uses: risk_tiers
WITH blended AS (
    SELECT *,
           rule_flags_count / greatest(1, max(rule_flags_count) OVER ()) AS rule_score,
           round(0.25 * if_anomaly_score + 0.55 * xgb_probability + 0.20 * rule_score, 9) AS ensemble_score,
           ensemble_score >= 0.5 AS flagged
    FROM claim_history
)
SELECT blended.*, risk_tier FROM blended LEFT JOIN risk_tiers ON ensemble_score > above AND ensemble_score <= up_to
