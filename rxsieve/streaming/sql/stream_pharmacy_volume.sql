-- uses: claim_facts
SELECT pharmacy_id, window_days, window_start,
       count(*) AS claim_count,
       count(*) FILTER (controlled) AS controlled_claims,
       count(*) FILTER (after_hours) AS after_hours_claims,
       sum(total_cost) AS total_cost
FROM (
    SELECT *, 1 AS window_days, service_date AS window_start FROM claim_facts
    UNION ALL
    SELECT *, 28, service_date - unnest(range(28))::INT FROM claim_facts
)
WHERE window_days = 1 OR isodow(window_start) = 1
GROUP BY pharmacy_id, window_days, window_start
