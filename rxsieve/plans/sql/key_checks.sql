-- uses: claim_versions
WITH keyed AS (
    SELECT 'claims' AS source_name, claim_id AS id,
           (claim_id || member_id || prescriber_id || pharmacy_id || ndc) IS NULL AS has_null, t::VARCHAR AS content
    FROM claims t
    UNION ALL
    SELECT 'claims_and_feed', claim_id, (claim_id || member_id || prescriber_id || pharmacy_id || ndc) IS NULL,
           t::VARCHAR
    FROM (SELECT * EXCLUDE (source_line_id) FROM claim_versions) t
    UNION ALL SELECT 'pharmacies', pharmacy_id, pharmacy_id IS NULL, t::VARCHAR FROM pharmacies t
    UNION ALL SELECT 'prescribers', prescriber_id, prescriber_id IS NULL, t::VARCHAR FROM prescribers t
    UNION ALL SELECT 'members', member_id, member_id IS NULL, t::VARCHAR FROM members t
), per_key AS (
    SELECT source_name, id, count(*) AS copies, count(*) FILTER (has_null) AS unfilled,
           count(DISTINCT content) AS versions
    FROM keyed
    GROUP BY source_name, id
)
SELECT source_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(unfilled), 0)::BIGINT AS null_keys,
       count(id) AS distinct_keys,
       count(id) FILTER (copies > 1) AS repeated_keys,
       count(id) FILTER (versions > 1) AS conflicting_keys,
       null_keys = 0 AND repeated_keys = 0 AS passed
FROM unnest(['claims', 'pharmacies', 'prescribers', 'members', 'claims_and_feed']) AS sources (source_name)
LEFT JOIN per_key USING (source_name)
GROUP BY source_name
