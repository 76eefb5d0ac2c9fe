SELECT ndc, d.therapeutic_class, d.drug_name,
       count(claim_id) AS claim_count,
       count(DISTINCT member_id) AS unique_members,
       coalesce(sum(total_cost), 0) AS total_cost,
       row_number() OVER (PARTITION BY d.therapeutic_class ORDER BY claim_count DESC, ndc)::INT AS class_rank
FROM drug_reference d LEFT JOIN claims USING (ndc)
WHERE d.therapeutic_class IS NOT NULL
GROUP BY ndc, d.therapeutic_class, d.drug_name
