WITH axes (changed, lowest, highest, per_unit) AS (
    VALUES ('cost_vs_awp_ratio', 5, 50, 10), ('quantity_vs_typical', 5, 50, 10), ('opioid_mme_daily', 0, 2000, 10),
           ('doctor_shopping_signal', 0, 5, 1), ('pharmacy_shopping_signal', 0, 5, 1), ('rule_flags_count', 0, 10, 1),
           ('is_controlled', 0, 1, 1), ('is_after_hours', 0, 1, 1)
), points AS (
    SELECT changed, (n - lowest + 1)::INT AS point_no, n / per_unit AS feature_value
    FROM axes, generate_series(lowest, highest) AS numbers (n)
)
-- A value scores like the first threshold at or above it, which names its step.
SELECT changed, point_no, feature_value, coalesce(min(threshold), 'inf') AS step
FROM points LEFT JOIN model_nodes ON model_name = 'boosted' AND feature = changed AND threshold >= feature_value
GROUP BY changed, point_no, feature_value
