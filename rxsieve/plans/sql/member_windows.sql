-- uses: claim_facts
SELECT d.member_id, d.service_date,
       count(DISTINCT pharmacy_id) AS unique_pharmacies,
       count(DISTINCT pharmacy_id) FILTER (controlled) AS controlled_pharmacies,
       count(*) AS claim_count
FROM (SELECT DISTINCT member_id, service_date FROM claims) d JOIN claim_facts c USING (member_id)
WHERE d.service_date - c.service_date BETWEEN 0 AND 89
GROUP BY d.member_id, d.service_date
