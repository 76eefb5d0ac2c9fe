SELECT brand.ndc AS brand_ndc, generic.ndc AS generic_ndc, gpi_code,
       brand.drug_name AS brand_drug_name, generic.drug_name AS generic_drug_name,
       brand.awp - generic.awp AS awp_difference,
       (SELECT count(*) FROM claims WHERE claims.ndc = brand.ndc) AS brand_claims,
       (SELECT count(*) FROM claims WHERE claims.ndc = generic.ndc) AS generic_claims
FROM drug_reference brand JOIN drug_reference generic USING (gpi_code)
WHERE brand.is_brand AND NOT generic.is_brand
