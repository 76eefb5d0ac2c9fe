-- uses: feature_table
WITH checks AS (
    SELECT 'binary' AS check_name,
           unnest(['is_controlled', 'is_specialty', 'is_weekend', 'is_after_hours', 'high_refill']) AS column_name
    UNION ALL
    SELECT 'non_negative',
           unnest(['cost_vs_awp_ratio', 'quantity_vs_typical', 'dispensing_fee_ratio', 'plan_paid_ratio',
                   'presc_controlled_ratio', 'pharm_controlled_ratio', 'rule_flags_count', 'opioid_mme_daily',
                   'doctor_shopping_signal', 'pharmacy_shopping_signal'])
    UNION ALL
    SELECT 'unit_range', unnest(['cost_percentile', 'pair_presc_exclusivity', 'pair_pharm_exclusivity'])
    UNION ALL
    SELECT 'not_null',
           unnest(['cost_vs_awp_ratio', 'quantity_vs_typical', 'is_controlled', 'is_weekend', 'is_after_hours',
                   'cost_percentile', 'dispensing_fee_ratio', 'rule_flags_count', 'is_anomaly'])
), cells AS (
    SELECT *
    FROM (SELECT COLUMNS('^(is_|high_|pair_|rule_)|ratio$|typical|percentile|daily|signal')::DOUBLE FROM feature_table)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT check_name, column_name,
           count(cells.column_name) FILTER (CASE check_name
               WHEN 'binary' THEN value NOT IN (0, 1)
               WHEN 'non_negative' THEN value < 0
               WHEN 'unit_range' THEN value IS NULL OR value NOT BETWEEN 0 AND 1
               ELSE value IS NULL OR isnan(value)
           END) AS violations
    FROM checks LEFT JOIN cells USING (column_name)
    GROUP BY check_name, column_name
    UNION ALL
    SELECT 'preserved', 'is_anomaly', count(*) FILTER (c.claim_id IS NULL OR f.claim_id IS NULL)
    FROM claims c FULL JOIN feature_table f ON c.claim_id = f.claim_id AND c.is_anomaly = f.is_anomaly
)
SELECT *, violations = 0 AS passed FROM counted
