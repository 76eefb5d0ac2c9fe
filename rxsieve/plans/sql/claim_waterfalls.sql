-- uses: ranked_contributions
SELECT claim_id, contribution_rank, feature, raw_value, contribution,
       if(contribution > 0, '↑ increases risk', '↓ decreases risk') AS direction,
       base_value + sum(contribution) OVER (PARTITION BY claim_id ORDER BY contribution_rank) AS running_total
FROM ranked_contributions
WHERE contribution_rank <= 10
