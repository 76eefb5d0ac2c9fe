-- uses: diagnosis_mismatches, brand_when_generic_available, cost_over_awp, inflated_quantities
WITH checked AS (
    SELECT *,
           claim_id IN (SELECT claim_id FROM diagnosis_mismatches WHERE reason = 'mismatch') AS mismatched,
           claim_id IN (SELECT claim_id FROM brand_when_generic_available) AS branded,
           claim_id IN (SELECT claim_id FROM cost_over_awp) AS overpriced,
           claim_id IN (SELECT claim_id FROM inflated_quantities) AS inflated
    FROM claims
)
SELECT pharmacy_id,
       count(*) AS total_claims,
       avg(mismatched::INT) AS diagnosis_mismatch_rate,
       avg(branded::INT) AS brand_with_generic_rate,
       avg(overpriced::INT) AS over_awp_rate,
       avg(inflated::INT) AS inflated_quantity_rate,
       count(*) FILTER (suspect) AS suspect_claims,
       coalesce(sum(plan_paid) FILTER (suspect AND claim_status = 'paid'), 0) AS suspect_plan_paid
FROM (SELECT *, mismatched OR branded OR overpriced OR inflated AS suspect FROM checked)
GROUP BY pharmacy_id
