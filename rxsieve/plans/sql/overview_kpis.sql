-- uses: scored_history
SELECT count(*) AS total_claims,
       count(*) FILTER (flagged) AS flagged_claims,
       100 * avg(flagged::INT) AS flag_pct,
       coalesce(sum(h.total_cost), 0) AS total_cost,
       coalesce(sum(h.total_cost) FILTER (flagged), 0) AS flagged_cost,
       0.3 * flagged_cost AS estimated_savings,
       count(*) FILTER (risk_tier = 'Critical') AS critical_claims,
       avg(ensemble_score) FILTER (flagged) AS avg_flagged_score
FROM scored_history h
