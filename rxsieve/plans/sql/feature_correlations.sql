-- uses: model_inputs, input_values
WITH variables AS (
    SELECT * FROM input_values
    UNION ALL
    SELECT claim_id, 'is_anomaly', is_anomaly::DOUBLE FROM claims
), coefficients AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
    FROM variables a JOIN variables b ON a.claim_id = b.claim_id AND a.feature < b.feature
    GROUP BY ALL
    HAVING least(stddev_pop(a.value), stddev_pop(b.value)) > 1e-12
), names AS (
    SELECT name
    FROM (SELECT count(COLUMNS(* EXCLUDE (claim_id))), count(*) AS is_anomaly FROM model_inputs)
    UNPIVOT (claims FOR name IN (COLUMNS(*)))
)
SELECT a.name AS feature_a, b.name AS feature_b, correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN coefficients c ON c.feature_a = a.name AND c.feature_b = b.name
