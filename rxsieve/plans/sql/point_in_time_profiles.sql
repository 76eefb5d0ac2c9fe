-- uses: claim_facts, prescriber_rolling_90d, pharmacy_rolling_90d
WITH member_days AS (
    SELECT d.member_id, d.service_date,
           count(DISTINCT prescriber_id) AS member_unique_prescribers_90d,
           count(DISTINCT pharmacy_id) AS member_unique_pharmacies_90d,
           avg(controlled::INT) AS member_controlled_ratio_90d
    FROM (SELECT DISTINCT member_id, service_date FROM claims) d
    LEFT JOIN claim_facts c ON c.member_id = d.member_id AND d.service_date - c.service_date BETWEEN 1 AND 90
    GROUP BY d.member_id, d.service_date
)
SELECT c.claim_id, c.service_date,
       p.service_date AS presc_profile_date,
       p.total_claims AS presc_total_claims_90d,
       p.unique_members AS presc_unique_members_90d,
       p.unique_pharmacies AS presc_unique_pharmacies_90d,
       p.avg_cost AS presc_avg_cost_90d,
       p.controlled_ratio AS presc_controlled_ratio_90d,
       p.weekend_ratio AS presc_weekend_ratio_90d,
       p.top_pharmacy_pct AS presc_top_pharmacy_pct_90d,
       h.service_date AS pharm_profile_date,
       h.total_claims AS pharm_total_claims_90d,
       h.unique_members AS pharm_unique_members_90d,
       h.unique_prescribers AS pharm_unique_prescribers_90d,
       h.avg_cost AS pharm_avg_cost_90d,
       h.controlled_ratio AS pharm_controlled_ratio_90d,
       h.reversal_rate AS pharm_reversal_rate_90d,
       h.after_hours_ratio AS pharm_after_hours_ratio_90d,
       m.* EXCLUDE (member_id, service_date)
FROM claims c
JOIN member_days m ON m.member_id = c.member_id AND m.service_date = c.service_date
ASOF LEFT JOIN prescriber_rolling_90d p ON p.prescriber_id = c.prescriber_id AND c.service_date > p.service_date
ASOF LEFT JOIN pharmacy_rolling_90d h ON h.pharmacy_id = c.pharmacy_id AND c.service_date > h.service_date
