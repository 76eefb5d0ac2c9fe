-- uses: feature_table
WITH tested AS (
    SELECT is_anomaly,
           [rule_high_mme, rule_presc_concentration, rule_high_cost, rule_high_quantity, rule_doctor_shopping,
            rule_pharmacy_shopping, rule_ds_mismatch, rule_high_refill, rule_high_dispensing_fee,
            rule_after_hours, 0]::BOOLEAN[] AS by_default,
           [opioid_mme_daily > 90, pair_presc_exclusivity > 0.5, cost_vs_awp_ratio > 1.5, quantity_vs_typical > 3,
            member_class_unique_prescribers >= 5, member_unique_pharmacies >= 3, days_supply_qty_mismatch > 0.2,
            refill_number >= 5, dispensing_fee > 15, is_after_hours = 1, pharm_controlled_ratio > 0.40] AS overridden
    FROM feature_table
)
SELECT rule_name,
       count(*) FILTER (by_default[n]) AS default_hits,
       count(*) FILTER (by_default[n] AND is_anomaly) AS default_anomalies,
       count(*) FILTER (overridden[n]) AS override_hits,
       count(*) FILTER (overridden[n] AND is_anomaly) AS override_anomalies
FROM unnest(['rule_high_mme', 'rule_presc_concentration', 'rule_high_cost', 'rule_high_quantity',
             'rule_doctor_shopping', 'rule_pharmacy_shopping', 'rule_ds_mismatch', 'rule_high_refill',
             'rule_high_dispensing_fee', 'rule_after_hours', 'rule_pharmacy_controlled'])
     WITH ORDINALITY AS rules (rule_name, n)
LEFT JOIN tested ON true
GROUP BY rule_name
