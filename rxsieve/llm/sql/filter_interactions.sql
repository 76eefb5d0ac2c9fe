WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), orders(letters) AS (
    SELECT ''
    UNION ALL
    SELECT letters || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter) WHERE NOT contains(letters, letter)
), outcomes AS (
    SELECT judged.*, letters AS filter_order, step::INT AS step, letters[step] AS letter,
        coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, letters[place])]), 6) AS removed_at
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(letters) = 5
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
