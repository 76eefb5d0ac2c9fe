-- uses: claim_facts
WITH observations AS (
    SELECT coalesce(COLUMNS(*)::DOUBLE, 0)
    FROM (
        SELECT count(*) FILTER (pharmacy_id NOT IN (SELECT pharmacy_id FROM pharmacies)) AS orphan_pharmacy,
               count(*) FILTER (prescriber_id NOT IN (SELECT prescriber_id FROM prescribers)) AS orphan_prescriber,
               count(*) FILTER (member_id NOT IN (SELECT member_id FROM members)) AS orphan_member,
               count(*) FILTER (total_cost < 0) AS negative_cost,
               count(*) - count(DISTINCT claim_id) AS duplicate_claim_id,
               avg(is_anomaly::INT) AS anomaly_rate,
               avg((total_cost = 0)::INT) AS zero_cost,
               count(*) FILTER (service_date NOT BETWEEN '2025-01-01' AND '2026-01-01') AS date_range,
               avg((claim_status = 'paid')::INT) AS paid_share,
               avg(weekend::INT) AS weekend_share
        FROM claim_facts
    )
)
SELECT check_name,
       if(check_name LIKE 'orphan%' OR check_name IN ('negative_cost', 'duplicate_claim_id'), 'error', 'warning')
           AS severity,
       observed,
       CASE check_name
           WHEN 'anomaly_rate' THEN observed BETWEEN 0.01 AND 0.10
           WHEN 'zero_cost' THEN observed <= 0.01
           WHEN 'paid_share' THEN observed BETWEEN 0.85 AND 0.98
           WHEN 'weekend_share' THEN observed <= 0.25
           ELSE observed = 0
       END AS passed
FROM observations UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
