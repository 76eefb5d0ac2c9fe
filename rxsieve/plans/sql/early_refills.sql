-- uses: successive_fills
SELECT claim_id, member_id, ndc, previous_claim_id, gap_days, previous_days_supply,
       previous_days_supply - gap_days AS days_early
FROM successive_fills
WHERE gap_days < 0.75 * previous_days_supply
