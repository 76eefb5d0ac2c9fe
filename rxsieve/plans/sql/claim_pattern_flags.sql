-- uses: inflated_quantities, cost_over_awp, diagnosis_mismatches, early_refills, concentrated_prescribers
-- uses: doctor_shopping_90d, therapeutic_duplication, billing_spikes, brand_when_generic_available
-- uses: pharmacy_shopping_90d, overlapping_fills, no_condition_history
WITH flags AS (
    SELECT claim_id,
           (claim_id IN (SELECT claim_id FROM inflated_quantities))::INT AS inflated_quantity,
           (claim_id IN (SELECT claim_id FROM cost_over_awp))::INT AS over_awp,
           (claim_id IN (SELECT claim_id FROM diagnosis_mismatches WHERE reason = 'mismatch'))::INT
               AS diagnosis_mismatch,
           (claim_id IN (SELECT claim_id FROM early_refills))::INT AS early_refill,
           ((prescriber_id, pharmacy_id) IN (SELECT (prescriber_id, pharmacy_id) FROM concentrated_prescribers))::INT
               AS concentrated_prescriber,
           (EXISTS (SELECT 1
                    FROM doctor_shopping_90d s
                    WHERE s.member_id = c.member_id AND s.therapeutic_class = c.therapeutic_class
                      AND s.service_date = c.service_date))::INT AS doctor_shopping,
           (claim_id IN (SELECT claim_id FROM therapeutic_duplication))::INT AS therapeutic_duplication,
           ((pharmacy_id, service_date::VARCHAR) IN (SELECT (pharmacy_id, period_key) FROM billing_spikes))::INT
               AS billing_spike,
           (claim_id IN (SELECT claim_id FROM brand_when_generic_available))::INT AS brand_with_generic,
           ((member_id, service_date) IN (SELECT (member_id, service_date) FROM pharmacy_shopping_90d))::INT
               AS pharmacy_shopping,
           (claim_id IN (SELECT claim_id FROM overlapping_fills))::INT AS overlapping_fill,
           (claim_id IN (SELECT claim_id FROM no_condition_history))::INT AS no_condition_history
    FROM claims c
)
SELECT *, list_sum([*COLUMNS(* EXCLUDE (claim_id))])::INT AS pattern_count FROM flags
