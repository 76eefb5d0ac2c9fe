-- uses: claim_facts
WITH sides AS (
    SELECT *, 'prescriber' AS entity_kind, prescriber_id AS entity_id, pharmacy_id AS partner_id FROM claim_facts
    UNION ALL
    SELECT *, 'pharmacy', pharmacy_id, prescriber_id FROM claim_facts
)
SELECT entity_kind, entity_id,
       count(*) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       count(DISTINCT partner_id) AS unique_partners,
       sum(total_cost) AS total_cost,
       avg(controlled::INT) AS controlled_ratio,
       max(partner_claims) / count(*) AS top_partner_pct,
       max(service_date) AS last_service_date
FROM (SELECT *, count(*) OVER (PARTITION BY entity_kind, entity_id, partner_id) AS partner_claims FROM sides)
GROUP BY entity_kind, entity_id
