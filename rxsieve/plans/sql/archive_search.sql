-- uses: scored_history
WITH compared AS (
    SELECT search_text, claim_id,
           [field FOR field IN [
               if(claim_id = search_text, 'claim_id', NULL),
               if(contains(lower(pharmacy_id), lower(search_text)), 'pharmacy_id', NULL),
               if(contains(lower(prescriber_id), lower(search_text)), 'prescriber_id', NULL),
               if(contains(lower(full_name), lower(search_text)), 'full_name', NULL),
               if(contains(lower(npi), lower(search_text)), 'npi', NULL)
           ] IF field IS NOT NULL] AS matched_fields,
           service_date, member_id, prescriber_id, full_name, pharmacy_id, drug_name, total_cost, ensemble_score, risk_tier
    FROM scored_history LEFT JOIN prescribers USING (prescriber_id),
         unnest(['CH0000000042', 'ph00000007', 'DR0000001', 'VEK', 'É', '42', '%']) AS texts (search_text)
)
SELECT * FROM compared WHERE len(matched_fields) > 0
