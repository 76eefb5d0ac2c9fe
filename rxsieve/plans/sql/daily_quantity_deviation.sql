SELECT claim_id, ndc,
       quantity / days_supply AS daily_quantity,
       avg(daily_quantity) OVER drug AS drug_mean,
       CASE WHEN stddev_samp(daily_quantity) OVER drug < 1e-12 THEN 0
            ELSE (daily_quantity - drug_mean) / stddev_samp(daily_quantity) OVER drug
       END AS zscore
FROM claims
WHERE days_supply > 0
WINDOW drug AS (PARTITION BY ndc)
