-- uses: scored_history
SELECT count(*) AS claim_count,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       avg(ensemble_score) AS avg_score,
       coalesce(sum(total_cost), 0) AS total_cost
FROM scored_history
WHERE ensemble_score >= 0.3 AND anomaly_type = 'none' AND risk_tier = 'Medium'
  AND contains(lower(pharmacy_id), 'ph') AND contains(prescriber_id, '1')
