-- uses: scored_history
SELECT *, violations = 0 AS passed
FROM (
    SELECT count(*) FILTER (if_anomaly_score NOT BETWEEN -0.01 AND 1.01) AS forest_range,
           count(*) FILTER (if_prediction NOT IN (0, 1)) AS forest_binary,
           count(*) FILTER (xgb_probability NOT BETWEEN 0 AND 1) AS boosted_range,
           count(*) FILTER (ensemble_score NOT BETWEEN -0.01 AND 1.01) AS ensemble_range,
           count(*) FILTER (flagged IS NULL) AS ensemble_binary,
           count(*) FILTER (risk_tier NOT IN ('Low', 'Medium', 'High', 'Critical')) AS known_tier
    FROM scored_history
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
