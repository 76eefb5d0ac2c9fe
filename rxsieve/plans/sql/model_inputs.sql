-- uses: feature_table
SELECT claim_id, coalesce(COLUMNS(* EXCLUDE (claim_id))::DOUBLE, 0)
FROM (
    SELECT claim_id, cost_vs_awp_ratio, quantity_vs_typical, days_supply_qty_mismatch, is_controlled, is_specialty,
           is_weekend, is_after_hours, cost_percentile, dispensing_fee_ratio, opioid_mme_daily, high_refill,
           plan_paid_ratio, pair_presc_exclusivity, pair_pharm_exclusivity, pair_log_volume,
           member_class_unique_prescribers, member_unique_pharmacies, member_unique_prescribers,
           member_controlled_ratio, doctor_shopping_signal, pharmacy_shopping_signal, presc_controlled_ratio,
           presc_top_pharmacy_pct, presc_avg_mme_per_patient, presc_after_hours_ratio, presc_cost_peer_zscore,
           presc_claims_per_member, pharm_controlled_ratio, pharm_reversal_rate, pharm_brand_ratio,
           pharm_after_hours_ratio, pharm_top_prescriber_pct, pharm_cost_peer_zscore, pharm_volume_peer_zscore,
           pharm_claims_per_member, rule_flags_count
    FROM feature_table
)
