-- uses: claim_facts
SELECT d.pharmacy_id, d.service_date,
       count(*) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       count(DISTINCT prescriber_id) AS unique_prescribers,
       avg(total_cost) AS avg_cost,
       avg(controlled::INT) AS controlled_ratio,
       avg((claim_status = 'reversed')::INT) AS reversal_rate,
       avg(after_hours::INT) AS after_hours_ratio
FROM (SELECT DISTINCT pharmacy_id, service_date FROM claims) d
JOIN claim_facts c ON c.pharmacy_id = d.pharmacy_id AND d.service_date - c.service_date BETWEEN 0 AND 89
GROUP BY d.pharmacy_id, d.service_date
