-- uses: detector_calls
SELECT model_name,
       row_number() OVER downwards AS point_no,
       score AS threshold,
       (sum(count(*) FILTER (is_anomaly)) OVER downwards)::BIGINT AS true_positives,
       (sum(count(*) FILTER (NOT is_anomaly)) OVER downwards)::BIGINT AS false_positives,
       coalesce(true_positives / nullif(sum(count(*) FILTER (is_anomaly)) OVER model, 0), 0) AS recall_score,
       coalesce(false_positives / nullif(sum(count(*) FILTER (NOT is_anomaly)) OVER model, 0), 0)
           AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_score
FROM detector_calls
GROUP BY model_name, score
WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC)
