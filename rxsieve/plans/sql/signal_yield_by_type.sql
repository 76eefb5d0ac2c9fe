-- uses: inflated_quantities, cost_over_awp, therapeutic_duplication, early_refills, diagnosis_mismatches
-- uses: concentrated_prescribers, doctor_shopping_90d
WITH hits AS (
    SELECT 'inflated_quantities' AS signal_name, claim_id FROM inflated_quantities
    UNION ALL SELECT 'cost_over_awp', claim_id FROM cost_over_awp
    UNION ALL SELECT 'therapeutic_duplication', claim_id FROM therapeutic_duplication
    UNION ALL SELECT 'early_refills', claim_id FROM early_refills
    UNION ALL SELECT 'diagnosis_mismatches', claim_id FROM diagnosis_mismatches WHERE reason = 'mismatch'
    UNION ALL SELECT 'concentrated_prescribers', claim_id
              FROM claims SEMI JOIN concentrated_prescribers USING (prescriber_id, pharmacy_id)
    UNION ALL SELECT 'doctor_shopping_90d', claim_id
              FROM claims SEMI JOIN doctor_shopping_90d USING (member_id, therapeutic_class, service_date)
), trials AS (
    SELECT claim_id, coalesce(anomaly_type, 'none') AS anomaly_type,
           unnest(['inflated_quantities', 'cost_over_awp', 'therapeutic_duplication', 'early_refills',
                   'diagnosis_mismatches', 'concentrated_prescribers', 'doctor_shopping_90d']) AS signal_name
    FROM claims
)
SELECT signal_name, anomaly_type,
       count(*) AS claim_count,
       count(hits.claim_id) AS hit_count,
       hit_count / claim_count AS hit_rate,
       coalesce(hit_count / nullif(sum(hit_count) OVER (PARTITION BY signal_name), 0), 0) AS share_of_hits
FROM trials LEFT JOIN hits USING (signal_name, claim_id)
GROUP BY signal_name, anomaly_type
