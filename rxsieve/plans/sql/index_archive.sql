SELECT dataset, (SELECT count(*) FROM claim_history) AS row_count
FROM unnest(['by_claim_id', 'by_pharmacy_id', 'by_prescriber_id']) AS copies (dataset)
UNION ALL
SELECT 'reasons', count(DISTINCT claim_id) FROM contributions
