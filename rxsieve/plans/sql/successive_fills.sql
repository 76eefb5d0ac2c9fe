SELECT *,
       lag(claim_id) OVER fills AS previous_claim_id,
       (service_date - lag(service_date) OVER fills)::INT AS gap_days,
       lag(days_supply) OVER fills AS previous_days_supply
FROM claims
WINDOW fills AS (PARTITION BY member_id, ndc ORDER BY service_date, claim_id)
