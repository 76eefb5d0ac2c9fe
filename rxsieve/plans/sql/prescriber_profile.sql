-- uses: claim_facts
WITH routed AS (
    SELECT *, count(*) OVER (PARTITION BY prescriber_id, pharmacy_id) AS pair_claims FROM claim_facts
), totals AS (
    SELECT prescriber_id,
           count(*) AS presc_total_claims,
           count(DISTINCT member_id) AS presc_unique_members,
           count(DISTINCT pharmacy_id) AS presc_unique_pharmacies,
           avg(total_cost) AS presc_avg_cost,
           sum(total_cost) AS presc_total_cost,
           avg(quantity) AS presc_avg_quantity,
           median(total_cost) AS presc_median_cost,
           count(*) FILTER (controlled) AS presc_controlled_count,
           avg(controlled::INT) AS presc_controlled_ratio,
           max(pair_claims) / count(*) AS presc_top_pharmacy_pct,
           coalesce(sum(mme_factor * quantity) FILTER (therapeutic_class = 'OPIOID_ANALGESIC')
                    / count(DISTINCT member_id) FILTER (therapeutic_class = 'OPIOID_ANALGESIC'),
                    0) AS presc_avg_mme_per_patient,
           avg(weekend::INT) AS presc_weekend_ratio,
           avg(after_hours::INT) AS presc_after_hours_ratio
    FROM routed
    GROUP BY prescriber_id
)
SELECT totals.*,
       specialty,
       CASE WHEN specialty IS NULL THEN NULL
            WHEN stddev_samp(presc_avg_cost) OVER peers < 1e-10 THEN 0
            ELSE (presc_avg_cost - avg(presc_avg_cost) OVER peers) / stddev_samp(presc_avg_cost) OVER peers
       END AS presc_cost_peer_zscore,
       presc_total_claims / presc_unique_members AS presc_claims_per_member
FROM totals LEFT JOIN prescribers USING (prescriber_id)
WINDOW peers AS (PARTITION BY specialty)
