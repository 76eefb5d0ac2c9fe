WITH counts AS (
    SELECT count(*) FILTER ((c.quantity > 0) IS NOT TRUE) AS quantity,
           count(*) FILTER ((c.days_supply > 0) IS NOT TRUE) AS days_supply,
           count(*) FILTER ((c.refill_number >= 0) IS NOT TRUE) AS refill_number,
           count(*) FILTER ((c.submit_hour BETWEEN 0 AND 23) IS NOT TRUE) AS submit_hour,
           count(*) FILTER ((ingredient_cost >= 0 AND dispensing_fee >= 0 AND copay >= 0 AND plan_paid >= 0
                             AND c.total_cost >= 0) IS NOT TRUE) AS costs,
           count(*) FILTER ((abs(round(100 * (c.total_cost - ingredient_cost - dispensing_fee))) < 2) IS NOT TRUE)
               AS total_cost,
           count(*) FILTER ((c.dea_schedule IN ('II', 'III', 'IV', 'V', 'NONE')) IS NOT TRUE) AS dea_schedule,
           count(*) FILTER ((lower(c.claim_status) IN ('paid', 'rejected', 'reversed')) IS NOT TRUE) AS claim_status,
           count(*) FILTER (NOT is_anomaly AND lower(anomaly_type) <> 'none') AS normal_untyped,
           7 - count(DISTINCT anomaly_type) FILTER (is_anomaly AND anomaly_type IN (
               'quantity_manipulation', 'prescriber_pharmacy_collusion', 'doctor_shopping',
               'therapeutic_duplication', 'phantom_billing', 'upcoding', 'refill_too_soon')) AS types_present,
           (SELECT count(*) FROM members WHERE (age BETWEEN 0 AND 120) IS NOT TRUE) AS age,
           (SELECT count(*) FROM members
            WHERE (lower(plan_type) IN ('commercial', 'medicare', 'medicaid', 'exchange', 'fep')) IS NOT TRUE)
               AS plan_type,
           (SELECT count(*) FROM pharmacies
            WHERE (lower(pharmacy_type) IN ('retail', 'mail_order', 'specialty', 'compounding')) IS NOT TRUE)
               AS pharmacy_type
    FROM claims c
)
SELECT *, violations = 0 AS passed FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
