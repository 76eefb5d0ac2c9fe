SELECT fill.claim_id, member_id, ndc, fill.service_date, fill.days_supply,
       count(*) AS extra_fills,
       sum(later.quantity)::BIGINT AS extra_quantity
FROM claims fill JOIN claims later USING (member_id, ndc)
WHERE (later.service_date, later.claim_id) > (fill.service_date, fill.claim_id)
  AND later.service_date - fill.service_date < fill.days_supply
GROUP BY fill.claim_id, member_id, ndc, fill.service_date, fill.days_supply
