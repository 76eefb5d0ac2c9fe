-- uses: scored_history
SELECT prescriber_id, breakdown, item,
       count(*) AS claim_count,
       row_number() OVER (PARTITION BY prescriber_id, breakdown ORDER BY count(*) DESC, item)::INT AS item_rank
FROM (
    SELECT prescriber_id, 'flagged_type' AS breakdown, anomaly_type AS item FROM scored_history WHERE flagged
    UNION ALL
    SELECT prescriber_id, 'top_drug', drug_name FROM scored_history
)
WHERE item IS NOT NULL
GROUP BY prescriber_id, breakdown, item
QUALIFY breakdown = 'flagged_type' OR item_rank <= 10
