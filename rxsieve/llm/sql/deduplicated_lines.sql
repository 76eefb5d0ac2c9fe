WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split
),
keyed AS (
    SELECT
        *,
        translate(
            trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT doc_id, place, line, coalesce(doc_id <> keeper, false) AS is_dropped
    FROM keyed LEFT JOIN shared USING (line_key)
),
summed AS (
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256,
        string_agg(if(is_dropped, 'd', 'k'), '' ORDER BY place) AS bits
    FROM judged
    GROUP BY doc_id
)
SELECT
    * EXCLUDE (bits),
    [length(run)::INT FOR run IN string_split(regexp_replace(bits, '(d+)', ',\1,', 'g'), ',')] AS keep_runs
FROM summed
