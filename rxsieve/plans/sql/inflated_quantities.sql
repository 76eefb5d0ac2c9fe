SELECT claim_id, pharmacy_id, ndc, quantity,
       quantity / typical_quantity AS quantity_vs_typical,
       CASE WHEN awp > 0 THEN ingredient_cost / (awp * typical_quantity) END AS cost_vs_typical_fill
FROM claims JOIN drug_reference USING (ndc)
WHERE typical_quantity > 0 AND quantity / typical_quantity > 3
