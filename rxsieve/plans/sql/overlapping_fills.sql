SELECT fill.claim_id, member_id, therapeutic_class, fill.service_date,
       count(*) AS active_fills,
       least(fill.days_supply, max(earlier.days_supply - (fill.service_date - earlier.service_date)))::INT
           AS overlap_days
FROM claims fill JOIN claims earlier USING (member_id, therapeutic_class)
WHERE fill.days_supply > 0
  AND (earlier.service_date, earlier.claim_id) < (fill.service_date, fill.claim_id)
  AND fill.service_date - earlier.service_date < earlier.days_supply
GROUP BY fill.claim_id, member_id, therapeutic_class, fill.service_date, fill.days_supply
