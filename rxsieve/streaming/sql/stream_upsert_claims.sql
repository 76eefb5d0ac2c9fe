-- uses: claim_versions
SELECT *
FROM claim_versions
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_line_id DESC NULLS LAST) = 1
