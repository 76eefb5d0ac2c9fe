-- uses: prescriber_risk_ranking
SELECT search_text, prescriber_id,
       row_number() OVER (PARTITION BY search_text ORDER BY risk_rank)::INT AS match_rank,
       count(*) OVER (PARTITION BY search_text) AS match_count,
       full_name, specialty, state, total_claims, flagged_claims, flag_pct, avg_score
FROM unnest(['VEK', 'É', 'dr00', '42']) AS texts (search_text)
JOIN prescriber_risk_ranking
  ON contains(lower(prescriber_id), lower(search_text))
  OR contains(lower(full_name), lower(search_text))
  OR contains(lower(npi), lower(search_text))
QUALIFY match_rank <= 20
