-- uses: claim_features, network_features
SELECT claim_id,
       (opioid_mme_daily > 90)::INT AS rule_high_mme,
       (pair_presc_exclusivity > 0.60)::INT AS rule_presc_concentration,
       (cost_vs_awp_ratio > 3)::INT AS rule_high_cost,
       (quantity_vs_typical > 3)::INT AS rule_high_quantity,
       coalesce(member_class_unique_prescribers >= 3, false)::INT AS rule_doctor_shopping,
       (member_unique_pharmacies >= 3)::INT AS rule_pharmacy_shopping,
       (days_supply_qty_mismatch > 0.5)::INT AS rule_ds_mismatch,
       (refill_number >= 6)::INT AS rule_high_refill,
       (dispensing_fee > 15)::INT AS rule_high_dispensing_fee,
       is_after_hours AS rule_after_hours,
       rule_high_mme + rule_presc_concentration + rule_high_cost + rule_high_quantity + rule_doctor_shopping
           + rule_pharmacy_shopping + rule_ds_mismatch + rule_high_refill + rule_high_dispensing_fee
           + rule_after_hours AS rule_flags_count
FROM claims JOIN claim_features USING (claim_id) JOIN network_features USING (claim_id)
