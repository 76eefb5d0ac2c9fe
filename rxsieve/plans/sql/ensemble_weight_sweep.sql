-- uses: scored_history
WITH mixes AS (
    SELECT f::INT AS forest_pct, b::INT AS boosted_pct, (100 - f - b)::INT AS rules_pct
    FROM generate_series(0, 100, 20) AS forest (f) JOIN generate_series(0, 100, 20) AS boosted (b) ON f + b <= 100
    UNION ALL
    SELECT 25, 55, 20
), settings AS (
    SELECT *, unnest([30, 40, 50, 60, 70]) AS threshold_pct FROM mixes
), calls AS (
    SELECT settings.*, is_anomaly,
           round((forest_pct * if_anomaly_score + boosted_pct * xgb_probability + rules_pct * rule_score) / 100, 9)
               >= threshold_pct / 100 AS positive
    FROM settings LEFT JOIN scored_history ON true
)
SELECT forest_pct, boosted_pct, rules_pct, threshold_pct,
       count(*) FILTER (positive) AS flagged,
       count(*) FILTER (positive AND is_anomaly) AS true_positives,
       coalesce(true_positives / nullif(flagged, 0), 0) AS precision_score,
       coalesce(true_positives / nullif(count(*) FILTER (is_anomaly), 0), 0) AS recall_score,
       coalesce(2 * true_positives / nullif(flagged + count(*) FILTER (is_anomaly), 0), 0) AS f1_score
FROM calls
GROUP BY forest_pct, boosted_pct, rules_pct, threshold_pct
