-- uses: claim_facts
WITH windowed AS (
    SELECT c.*, as_of, count(*) OVER (PARTITION BY c.prescriber_id, as_of, pharmacy_id) AS pharmacy_claims
    FROM (SELECT DISTINCT prescriber_id, service_date AS as_of FROM claims) d
    JOIN claim_facts c ON c.prescriber_id = d.prescriber_id AND as_of - c.service_date BETWEEN 0 AND 89
)
SELECT prescriber_id, as_of AS service_date,
       count(*) AS total_claims,
       count(DISTINCT member_id) AS unique_members,
       count(DISTINCT pharmacy_id) AS unique_pharmacies,
       avg(total_cost) AS avg_cost,
       avg(controlled::INT) AS controlled_ratio,
       avg(weekend::INT) AS weekend_ratio,
       max(pharmacy_claims) / count(*) AS top_pharmacy_pct
FROM windowed
GROUP BY prescriber_id, as_of
