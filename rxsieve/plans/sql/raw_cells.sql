-- One row per row of a raw table, with a list of its cells.
WITH cells AS (
    SELECT 'claims' AS table_name, is_anomaly, [UNPACK({'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR})]
    FROM claims
    UNION ALL
    SELECT 'pharmacies', NULL, [UNPACK({'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR})] FROM pharmacies
    UNION ALL
    SELECT 'prescribers', NULL, [UNPACK({'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR})] FROM prescribers
    UNION ALL
    SELECT 'members', NULL, [UNPACK({'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR})] FROM members
    UNION ALL
    SELECT 'drug_reference', NULL, [UNPACK({'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR})]
    FROM drug_reference
)
SELECT *
FROM (VALUES ('claims', 27), ('pharmacies', 10), ('prescribers', 9), ('members', 9), ('drug_reference', 12))
     AS declared (table_name, column_count)
LEFT JOIN cells AS found (table_name, is_anomaly, cells) USING (table_name)
