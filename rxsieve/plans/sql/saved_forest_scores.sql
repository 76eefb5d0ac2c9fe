-- uses: leaves_reached
WITH raw AS (
    SELECT claim_id,
           pow(2, -avg(node_depth + CASE WHEN cover <= 2 THEN cover - 1
                                         ELSE 2 * (ln(cover - 1) + 0.5772156649) - 2 * (cover - 1) / cover END)
                  / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS raw_score
    FROM leaves_reached
    WHERE model_name = 'forest'
    GROUP BY claim_id
)
SELECT claim_id,
       raw_score,
       coalesce((raw_score - min(raw_score) OVER ()) / nullif(max(raw_score) OVER () - min(raw_score) OVER (), 0), 0)
           AS if_anomaly_score,
       (raw_score > 0.5)::INT AS if_prediction
FROM raw
