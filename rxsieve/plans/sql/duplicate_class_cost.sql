-- uses: therapeutic_duplication
SELECT member_id, therapeutic_class,
       count(*) AS class_claims,
       count(DISTINCT prescriber_id) AS class_prescribers,
       sum(total_cost) AS class_cost,
       count(partner_claims) AS duplicate_claims,
       sum(total_cost) FILTER (partner_claims > 0) AS duplicate_cost,
       count(*) OVER (PARTITION BY member_id) AS member_duplicate_class_count
FROM claims LEFT JOIN therapeutic_duplication USING (claim_id, member_id, therapeutic_class)
GROUP BY member_id, therapeutic_class
HAVING duplicate_claims > 0
