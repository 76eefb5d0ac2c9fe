-- uses: input_values, saved_boosted_scores
WITH dated AS (
    SELECT feature, value,
           CASE WHEN service_date >= DATE '2025-07-01' THEN strftime(service_date, '%Y-%m') ELSE 'baseline' END AS period
    FROM (
        SELECT claim_id, feature, value FROM input_values
        UNION ALL
        SELECT claim_id, 'xgb_probability', xgb_probability FROM saved_boosted_scores
    ) JOIN claims USING (claim_id)
),
ranked AS (
    SELECT feature, value,
           count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY feature) AS size
    FROM dated
    WHERE period = 'baseline'
),
edges AS (
    SELECT feature, list(edge) AS edges
    FROM (SELECT feature, min(value) AS edge FROM ranked, range(1, 10) t(k) WHERE 10 * at_or_below >= k * size GROUP BY feature, k)
    GROUP BY feature
),
shares AS (
    SELECT feature, period, bin, count(*) AS claim_count,
           greatest(avg((len(list_filter(edges, lambda edge: value - edge > 1e-9)) = bin)::INT), 0.0001) AS share
    FROM dated JOIN edges USING (feature), range(10) t(bin)
    GROUP BY feature, period, bin
)
SELECT feature, m.period AS year_month, b.claim_count AS baseline_claims, m.claim_count AS month_claims,
       sum((m.share - b.share) * ln(m.share / b.share)) AS psi, psi > 0.2 AS drifted
FROM shares AS m JOIN shares AS b USING (feature, bin)
WHERE m.period <> 'baseline' AND b.period = 'baseline'
GROUP BY feature, m.period, b.claim_count, m.claim_count
