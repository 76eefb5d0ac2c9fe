-- uses: detector_calls
SELECT model_name, anomaly_type,
       count(*) AS total,
       count(*) FILTER (positive) AS detected,
       round_even(10000 * detected / total, 0) / 10000 AS detection_rate
FROM detector_calls
WHERE model_name <> 'rules' AND anomaly_type <> 'none'
GROUP BY model_name, anomaly_type
