-- uses: scored_history
WITH risk AS (
    SELECT prescriber_id,
           row_number() OVER (ORDER BY round(avg(ensemble_score), 9) DESC, prescriber_id) AS risk_rank,
           count(*) AS total_claims,
           count(*) FILTER (flagged) AS flagged_claims,
           100 * avg(flagged::INT) AS flag_pct,
           avg(ensemble_score) AS avg_score,
           sum(total_cost) AS total_cost
    FROM scored_history
    GROUP BY prescriber_id
)
SELECT risk.*, full_name, npi, dea_number, specialty, state, practice_type
FROM risk LEFT JOIN prescribers USING (prescriber_id)
