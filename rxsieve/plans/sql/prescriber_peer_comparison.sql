-- uses: prescriber_profile
SELECT prescriber_id, measure_name, specialty, own_value,
       CASE WHEN specialty IS NOT NULL
            THEN sum(own_value * presc_total_claims) OVER peers
                 / sum(presc_total_claims) FILTER (own_value IS NOT NULL) OVER peers
       END AS peer_value
FROM prescriber_profile UNPIVOT INCLUDE NULLS (
    own_value FOR measure_name IN (presc_controlled_ratio, presc_top_pharmacy_pct, presc_after_hours_ratio,
                                   presc_cost_peer_zscore, presc_claims_per_member)
)
WINDOW peers AS (PARTITION BY specialty, measure_name)
