-- uses: claim_facts
SELECT claim_id,
       count(*) OVER (PARTITION BY prescriber_id, pharmacy_id) AS pair_claim_count,
       pair_claim_count / count(*) OVER (PARTITION BY prescriber_id) AS pair_presc_exclusivity,
       pair_claim_count / count(*) OVER (PARTITION BY pharmacy_id) AS pair_pharm_exclusivity,
       ln(1 + pair_claim_count) AS pair_log_volume,
       CASE WHEN therapeutic_class IS NOT NULL
            THEN count(DISTINCT prescriber_id) OVER (PARTITION BY member_id, therapeutic_class)
       END AS member_class_unique_prescribers,
       count(DISTINCT pharmacy_id) OVER own AS member_unique_pharmacies,
       count(DISTINCT prescriber_id) OVER own AS member_unique_prescribers,
       count(*) OVER own AS member_total_claims,
       avg(controlled::INT) OVER own AS member_controlled_ratio,
       coalesce(member_class_unique_prescribers >= 3, false)::INT AS doctor_shopping_signal,
       (member_unique_pharmacies >= 3)::INT AS pharmacy_shopping_signal
FROM claim_facts
WINDOW own AS (PARTITION BY member_id)
