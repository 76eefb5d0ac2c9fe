-- uses: scored_history
SELECT entity_kind, entity_id,
       row_number() OVER (PARTITION BY entity_kind ORDER BY round(avg(ensemble_score), 9) DESC, entity_id)::INT
           AS risk_rank,
       avg(ensemble_score) AS avg_score,
       count(*) AS claim_count
FROM scored_history UNPIVOT (entity_id FOR entity_kind IN (pharmacy_id AS pharmacy, prescriber_id AS prescriber))
GROUP BY entity_kind, entity_id
QUALIFY risk_rank <= 10
