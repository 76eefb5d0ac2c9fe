-- uses: scored_history
WITH choices AS (
    SELECT type_filter, unnest(['All', 'Critical', 'High', 'Medium', 'Low']) AS tier_filter
    FROM (SELECT 'All' AS type_filter UNION SELECT anomaly_type FROM claim_history WHERE anomaly_type IS NOT NULL)
)
SELECT type_filter, tier_filter,
       count(claim_id) AS claim_count,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       avg(ensemble_score) AS avg_score,
       coalesce(sum(total_cost), 0) AS total_cost
FROM choices
LEFT JOIN scored_history
       ON ensemble_score >= 0.3 AND type_filter IN ('All', anomaly_type) AND tier_filter IN ('All', risk_tier)
GROUP BY type_filter, tier_filter
