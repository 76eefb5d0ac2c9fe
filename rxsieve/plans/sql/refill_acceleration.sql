-- uses: claim_facts
WITH gaps AS (
    SELECT member_id, ndc,
           row_number() OVER fills - 1 AS gap_no,
           (service_date - lag(service_date) OVER fills)::INT AS gap
    FROM claim_facts
    WHERE controlled
    WINDOW fills AS (PARTITION BY member_id, ndc ORDER BY service_date)
)
SELECT member_id, ndc,
       count(*) + 1 AS fill_count,
       first(gap ORDER BY gap_no) AS first_gap_days,
       last(gap ORDER BY gap_no) AS last_gap_days,
       regr_slope(gap, gap_no) AS gap_slope
FROM gaps
WHERE gap_no > 0
GROUP BY member_id, ndc
HAVING fill_count >= 4 AND count(*) * sum(gap * gap_no) < sum(gap) * sum(gap_no)
