-- uses: scored_history
WITH links AS (
    SELECT prescriber_id, pharmacy_id,
           row_number() OVER (PARTITION BY prescriber_id ORDER BY count(*) DESC, pharmacy_id)::INT AS link_rank,
           count(*) AS claim_count,
           count(*) FILTER (flagged) AS flagged_claims
    FROM scored_history
    GROUP BY prescriber_id, pharmacy_id
)
SELECT *,
       100 * claim_count / sum(claim_count) FILTER (link_rank <= 10) OVER (PARTITION BY prescriber_id) AS pct_of_shown,
       100 * claim_count / sum(claim_count) OVER (PARTITION BY prescriber_id) AS pct_of_all
FROM links
QUALIFY link_rank <= 10
