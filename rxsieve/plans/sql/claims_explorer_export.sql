-- uses: scored_history
SELECT nullif(claim_id, '') AS claim_id, service_date, nullif(member_id, '') AS member_id,
       nullif(prescriber_id, '') AS prescriber_id, nullif(pharmacy_id, '') AS pharmacy_id,
       nullif(drug_name, '') AS drug_name, quantity, total_cost, ensemble_score, risk_tier,
       nullif(anomaly_type, '') AS anomaly_type
FROM scored_history
WHERE ensemble_score >= 0.3
