-- uses: scored_history
SELECT anomaly_type,
       count(*) AS claim_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(*) FILTER (flagged) AS detected,
       100 * avg(flagged::INT) AS detection_pct,
       avg(ensemble_score) AS avg_score,
       sum(total_cost) AS total_cost
FROM scored_history
WHERE is_anomaly AND anomaly_type IS NOT NULL
GROUP BY anomaly_type
