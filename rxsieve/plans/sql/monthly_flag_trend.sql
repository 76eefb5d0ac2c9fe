-- uses: scored_history
SELECT strftime(service_date, '%Y-%m') AS year_month,
       count(*) AS total_claims,
       count(*) FILTER (flagged) AS flagged_claims,
       100 * avg(flagged::INT) AS flag_pct
FROM scored_history
GROUP BY year_month
