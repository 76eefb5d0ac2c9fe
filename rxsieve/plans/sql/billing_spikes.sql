SELECT pharmacy_id, grain, period_key,
       count(*) AS claim_count,
       avg(claim_count) OVER own AS mean_count,
       (claim_count - mean_count) / nullif(stddev_samp(claim_count) OVER own, 0) AS zscore
FROM (
    SELECT pharmacy_id, 'date' AS grain, strftime(service_date, '%Y-%m-%d') AS period_key FROM claims
    UNION ALL
    SELECT pharmacy_id, 'day_of_month', strftime(service_date, '%d') FROM claims
)
GROUP BY pharmacy_id, grain, period_key
WINDOW own AS (PARTITION BY pharmacy_id, grain)
QUALIFY round(zscore, 6) > 3
