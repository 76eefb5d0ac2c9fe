-- uses: scored_history, risk_tiers
SELECT risk_tier, tier_rank,
       count(claim_id) AS claim_count,
       100 * count(claim_id) / (SELECT greatest(1, count(*)) FROM claim_history) AS claim_pct
FROM risk_tiers LEFT JOIN scored_history USING (risk_tier)
GROUP BY risk_tier, tier_rank
