WITH split AS (
    SELECT line_id, raw_line,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM claim_feed
), checked AS (
    SELECT line_id, f,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN starts_with(raw_line, 'claim_id,') THEN 'header'
                WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') OR len(f) <> 27
                    THEN 'bad_shape'
                WHEN list_count(list_select(f, [1, 2, 3, 4, 5, 6, 7, 12, 13, 14, 15, 16, 18, 19, 23, 24, 25, 26])) < 18
                    THEN 'missing_value'
                WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(TRY_CAST(f[2] AS DATE)) > 0
                     AND list_bool_and([regexp_full_match(f[i], '-?[0-9]{1,9}') FOR i IN [3, 12, 13, 14]])
                     AND list_bool_and(
                         [regexp_full_match(f[i], '-?[0-9]+(\.[0-9]+)?') FOR i IN [15, 16, 17, 18, 19, 25]])
                     AND list_bool_and([f[i] IN ('True', 'False') FOR i IN [22, 24, 26]])
                    THEN 'ok'
                ELSE 'bad_value'
           END AS outcome
    FROM split
)
SELECT line_id, outcome, f[1] AS claim_id, f[2]::DATE AS service_date, f[3]::INT AS submit_hour, f[4] AS member_id,
       f[5] AS prescriber_id, f[6] AS pharmacy_id, f[7] AS ndc, f[8] AS drug_name, f[9] AS generic_name,
       f[10] AS therapeutic_class, f[11] AS dea_schedule, f[12]::INT AS quantity, f[13]::INT AS days_supply,
       f[14]::INT AS refill_number, f[15]::DOUBLE AS ingredient_cost, f[16]::DOUBLE AS dispensing_fee,
       f[17]::DOUBLE AS copay, f[18]::DOUBLE AS plan_paid, f[19]::DOUBLE AS total_cost, f[20] AS diagnosis_code,
       f[21] AS diagnosis_desc, f[22]::BOOLEAN AS prior_auth_flag, f[23] AS claim_status, f[24]::BOOLEAN AS is_brand,
       f[25]::DOUBLE AS mme_factor, f[26]::BOOLEAN AS is_anomaly, f[27] AS anomaly_type
FROM (SELECT line_id, outcome, CASE WHEN outcome = 'ok' THEN f END AS f FROM checked)
