SELECT pharmacy_id, pharmacy_type,
       count(*) AS claim_count,
       avg(total_cost) AS avg_cost,
       avg(avg_cost) OVER peers AS peer_avg_cost,
       CASE WHEN peer_avg_cost > 0 THEN avg_cost / peer_avg_cost END AS cost_ratio,
       CASE WHEN stddev_samp(avg_cost) OVER peers < 1e-10 THEN 0
            ELSE (avg_cost - peer_avg_cost) / stddev_samp(avg_cost) OVER peers
       END AS zscore
FROM claims JOIN pharmacies USING (pharmacy_id)
WHERE pharmacy_type IS NOT NULL
GROUP BY pharmacy_id, pharmacy_type
WINDOW peers AS (PARTITION BY pharmacy_type)
