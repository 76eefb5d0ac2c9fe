-- uses: claim_arrivals
WITH timely AS (
    SELECT claim_id,
           lag(claim_id) OVER fills AS previous_claim_id,
           (service_date - lag(service_date) OVER fills)::INT AS gap_days,
           lag(days_supply) OVER fills AS previous_days_supply
    FROM claim_arrivals
    WHERE NOT is_late
    WINDOW fills AS (PARTITION BY member_id, ndc ORDER BY service_date, claim_id)
)
SELECT claim_id, member_id, ndc, delivery_no,
       CASE WHEN is_late THEN 'late'
            WHEN previous_claim_id IS NULL THEN 'first'
            WHEN gap_days < 0.75 * previous_days_supply THEN 'early'
            ELSE 'ok' END AS verdict,
       previous_claim_id, gap_days,
       CASE WHEN verdict = 'early' THEN previous_days_supply - gap_days END AS days_early
FROM claim_arrivals LEFT JOIN timely USING (claim_id)
