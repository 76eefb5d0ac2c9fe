-- uses: claim_facts
WITH routed AS (
    SELECT *, count(*) OVER (PARTITION BY prescriber_id, pharmacy_id) AS pair_claims FROM claim_facts
), totals AS (
    SELECT pharmacy_id,
           count(*) AS pharm_total_claims,
           count(DISTINCT prescriber_id) AS pharm_unique_prescribers,
           count(DISTINCT member_id) AS pharm_unique_members,
           avg(total_cost) AS pharm_avg_cost,
           sum(total_cost) AS pharm_total_cost,
           median(total_cost) AS pharm_median_cost,
           avg(quantity) AS pharm_avg_quantity,
           count(*) FILTER (controlled) AS pharm_controlled_count,
           avg(controlled::INT) AS pharm_controlled_ratio,
           avg((claim_status = 'reversed')::INT) AS pharm_reversal_rate,
           avg((claim_status = 'rejected')::INT) AS pharm_rejection_rate,
           avg(is_brand::INT) AS pharm_brand_ratio,
           avg(after_hours::INT) AS pharm_after_hours_ratio,
           max(pair_claims) / count(*) AS pharm_top_prescriber_pct
    FROM routed
    GROUP BY pharmacy_id
)
SELECT totals.*,
       pharmacy_type,
       state,
       CASE WHEN pharmacy_type IS NULL OR state IS NULL THEN NULL
            WHEN stddev_samp(pharm_avg_cost) OVER nearby < 1e-10 THEN 0
            ELSE (pharm_avg_cost - avg(pharm_avg_cost) OVER nearby) / stddev_samp(pharm_avg_cost) OVER nearby
       END AS pharm_cost_peer_zscore,
       CASE WHEN pharmacy_type IS NULL THEN NULL
            WHEN stddev_samp(pharm_total_claims) OVER alike < 1e-10 THEN 0
            ELSE (pharm_total_claims - avg(pharm_total_claims) OVER alike) / stddev_samp(pharm_total_claims) OVER alike
       END AS pharm_volume_peer_zscore,
       pharm_total_claims / pharm_unique_members AS pharm_claims_per_member
FROM totals LEFT JOIN pharmacies USING (pharmacy_id)
WINDOW nearby AS (PARTITION BY pharmacy_type, state), alike AS (PARTITION BY pharmacy_type)
