SELECT key_column, key_value,
       count(*) AS claim_count,
       min(service_date) AS first_service_date,
       max(service_date) AS last_service_date
FROM (
    SELECT 'member_id' AS key_column, member_id AS key_value, service_date
    FROM claims ANTI JOIN members USING (member_id)
    UNION ALL
    SELECT 'prescriber_id', prescriber_id, service_date FROM claims ANTI JOIN prescribers USING (prescriber_id)
    UNION ALL
    SELECT 'pharmacy_id', pharmacy_id, service_date FROM claims ANTI JOIN pharmacies USING (pharmacy_id)
    UNION ALL
    SELECT 'ndc', ndc, service_date FROM claims ANTI JOIN drug_reference USING (ndc)
)
GROUP BY key_column, key_value
