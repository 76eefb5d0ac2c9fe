SELECT d.member_id, d.therapeutic_class, d.service_date,
       count(DISTINCT prescriber_id) AS unique_prescribers,
       count(DISTINCT pharmacy_id) AS unique_pharmacies,
       count(*) AS claim_count
FROM (SELECT DISTINCT member_id, therapeutic_class, service_date FROM claims) d
JOIN claims c USING (member_id, therapeutic_class)
WHERE d.service_date - c.service_date BETWEEN 0 AND 89
GROUP BY d.member_id, d.therapeutic_class, d.service_date
