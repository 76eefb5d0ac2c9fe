SELECT claim_id, pharmacy_id, ndc,
       awp * quantity AS list_cost,
       ingredient_cost / list_cost AS cost_vs_awp_ratio,
       ingredient_cost - list_cost AS excess_cost
FROM claims JOIN drug_reference USING (ndc)
WHERE list_cost > 0 AND cost_vs_awp_ratio > 1.5
