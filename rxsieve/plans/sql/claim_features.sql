-- uses: claim_facts
SELECT claim_id,
       CASE WHEN awp * quantity > 0 THEN ingredient_cost / (awp * quantity) ELSE 1 END AS cost_vs_awp_ratio,
       CASE WHEN typical_quantity > 0 THEN quantity / typical_quantity ELSE 1 END AS quantity_vs_typical,
       abs(coalesce(quantity / nullif(typical_quantity, 0), 1)
           - coalesce(days_supply / nullif(typical_days_supply, 0), 1)) AS days_supply_qty_mismatch,
       controlled::INT AS is_controlled,
       coalesce(c.therapeutic_class IN ('BIOLOGIC_IMMUNOLOGY', 'ONCOLOGY', 'HEPATITIS_C'), false)::INT AS is_specialty,
       weekend::INT AS is_weekend,
       after_hours::INT AS is_after_hours,
       CASE WHEN c.therapeutic_class IS NOT NULL
            THEN (rank() OVER by_cost + count(*) OVER by_cost) / 2 / count(*) OVER (PARTITION BY c.therapeutic_class)
       END AS cost_percentile,
       CASE WHEN total_cost > 0 THEN dispensing_fee / total_cost ELSE 0 END AS dispensing_fee_ratio,
       CASE WHEN days_supply > 0 THEN c.mme_factor * quantity / days_supply ELSE 0 END AS opioid_mme_daily,
       month(service_date)::INT AS service_month,
       (isodow(service_date) - 1)::INT AS service_dow,
       (refill_number >= 6)::INT AS high_refill,
       CASE WHEN total_cost > 0 THEN plan_paid / total_cost ELSE 0 END AS plan_paid_ratio
FROM claim_facts c LEFT JOIN drug_reference USING (ndc)
WINDOW by_cost AS (PARTITION BY c.therapeutic_class ORDER BY total_cost)
