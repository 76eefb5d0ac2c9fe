-- uses: claim_facts, member_class_windows, member_windows, duplicate_class_cost, early_refills
WITH card AS (
    SELECT member_id,
           count(*) AS total_claims,
           avg(controlled::INT) AS controlled_ratio,
           (SELECT coalesce(max(unique_prescribers), 0) FROM member_class_windows w WHERE w.member_id = c.member_id)
               AS max_class_prescribers_90d,
           (SELECT max(unique_pharmacies) FROM member_windows w WHERE w.member_id = c.member_id) AS max_pharmacies_90d,
           (SELECT count(*) FROM duplicate_class_cost d WHERE d.member_id = c.member_id) AS duplicate_class_count,
           (SELECT count(*) FROM early_refills e WHERE e.member_id = c.member_id) AS early_refill_count
    FROM claim_facts c
    GROUP BY member_id
)
SELECT *,
       (max_class_prescribers_90d >= 5)::INT + (max_pharmacies_90d >= 3)::INT
           + (duplicate_class_count > 0)::INT + (early_refill_count > 0)::INT AS signal_count
FROM card
