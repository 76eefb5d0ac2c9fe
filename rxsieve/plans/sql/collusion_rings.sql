-- uses: claim_facts
WITH RECURSIVE links AS (
    SELECT prescriber_id, pharmacy_id, count(*) AS shared
    FROM claim_facts
    GROUP BY prescriber_id, pharmacy_id
    QUALIFY shared >= 5 AND 5 * shared >= sum(shared) OVER (PARTITION BY prescriber_id) AND avg(controlled::INT) > 0.5
), reach AS (
    SELECT prescriber_id, prescriber_id AS reached FROM links
    UNION
    SELECT reach.prescriber_id, there.prescriber_id
    FROM reach JOIN links here ON here.prescriber_id = reached JOIN links there USING (pharmacy_id)
), ringed AS (
    SELECT prescriber_id, pharmacy_id, ring_id,
           count(DISTINCT prescriber_id) OVER ring AS ring_prescribers,
           count(DISTINCT pharmacy_id) OVER ring AS ring_pharmacies,
           (sum(shared) OVER ring)::BIGINT AS ring_claims
    FROM links JOIN (SELECT prescriber_id, min(reached) AS ring_id FROM reach GROUP BY ALL) USING (prescriber_id)
    WINDOW ring AS (PARTITION BY ring_id)
)
SELECT DISTINCT entity_kind, entity_id, ring_id, ring_prescribers, ring_pharmacies, ring_claims
FROM ringed UNPIVOT (entity_id FOR entity_kind IN (pharmacy_id AS pharmacy, prescriber_id AS prescriber))
