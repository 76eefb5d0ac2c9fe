-- uses: ranked_contributions
WITH worded AS (
    SELECT *,
           CASE WHEN regexp_matches(feature, 'ratio|pct|percentile')
                    THEN if(raw_value <= 1.5, printf('%.1f%%', raw_value * 100), printf('%.2fx', raw_value))
                WHEN contains(feature, 'zscore') THEN printf('%+.1fσ', raw_value)
                WHEN contains(feature, 'mme') THEN printf('%.0f MME', raw_value)
                WHEN starts_with(feature, 'is_') OR starts_with(feature, 'high_refill')
                    THEN if(raw_value <> 0, 'Yes', 'No')
                WHEN regexp_matches(feature, 'count|signal') THEN printf('%.0f', raw_value)
                ELSE printf('%.2f', raw_value)
           END AS shown,
           CASE WHEN abs(contribution) > 1 THEN 'strongly' WHEN abs(contribution) > 0.3 THEN 'moderately'
                ELSE 'slightly' END AS strength,
           printf('  • The **%s** (%s) %s %s the risk score', replace(feature, '_', ' '), shown, strength,
                  if(contribution > 0, 'increases', 'decreases')) AS sentence
    FROM ranked_contributions
)
SELECT claim_id,
       concat_ws(
           chr(10),
           format('**Claim {}** — {} (${:,.2f})', claim_id, coalesce(drug_name, 'Unknown'), coalesce(total_cost, 0)),
           '',
           'This claim was flagged because:',
           string_agg(sentence, chr(10) ORDER BY contribution_rank) FILTER (contribution_rank <= 5),
           '',
           printf('_Base risk score: %.3f_', min(base_value))
       ) AS explanation
FROM worded LEFT JOIN claim_history USING (claim_id)
GROUP BY claim_id, drug_name, total_cost
