-- uses: ingest_claim_feed
SELECT *, NULL::BIGINT AS source_line_id FROM claims
UNION ALL
SELECT * EXCLUDE (line_id, outcome), line_id FROM ingest_claim_feed WHERE outcome = 'ok'
