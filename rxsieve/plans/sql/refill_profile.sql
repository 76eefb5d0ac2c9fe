-- uses: successive_fills
SELECT member_id, ndc,
       count(*) AS fill_count,
       min(service_date) AS first_fill_date,
       max(service_date) AS last_fill_date,
       max(refill_number) AS max_refill_number,
       avg(gap_days) AS avg_gap_days,
       last(gap_days ORDER BY service_date, claim_id) AS days_since_last_fill,
       30 * (fill_count - 1) / nullif(last_fill_date - first_fill_date, 0) AS refills_per_30_days,
       count(*) FILTER (gap_days < 0.75 * previous_days_supply) AS early_refill_count
FROM successive_fills
GROUP BY member_id, ndc
