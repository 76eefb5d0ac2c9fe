SELECT claim_id, pharmacy_id, claims.ndc,
       count(*) AS generic_options,
       first(generic.ndc ORDER BY generic.awp, generic.ndc) FILTER (generic.awp > 0) AS cheapest_generic_ndc,
       ingredient_cost - quantity * min(generic.awp) FILTER (generic.awp > 0) AS possible_saving
FROM claims
JOIN drug_reference brand ON brand.ndc = claims.ndc AND brand.is_brand
JOIN drug_reference generic ON generic.gpi_code = brand.gpi_code AND NOT generic.is_brand
GROUP BY claim_id, pharmacy_id, claims.ndc, ingredient_cost, quantity
