-- uses: scored_history
SELECT claim_id, service_date, member_id, prescriber_id, pharmacy_id, drug_name, quantity, total_cost,
       ensemble_score, risk_tier, anomaly_type,
       row_number() OVER (ORDER BY ensemble_score DESC, claim_id)::INT AS list_rank
FROM scored_history
WHERE ensemble_score >= 0.3 AND anomaly_type = 'none' AND risk_tier = 'Medium'
  AND contains(lower(pharmacy_id), 'ph') AND contains(prescriber_id, '1')
QUALIFY list_rank <= 500
