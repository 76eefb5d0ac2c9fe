-- uses: scored_history
WITH RECURSIVE named AS MATERIALIZED (
    SELECT claim_id, ensemble_score,
           unnest(['member', 'prescriber', 'pharmacy']) AS entity_kind,
           unnest([member_id, prescriber_id, pharmacy_id]) AS entity_id
    FROM scored_history
), links AS MATERIALIZED (
    SELECT a.entity_kind, a.entity_id, b.entity_kind AS other_kind, b.entity_id AS other_id, count(*) AS weight
    FROM named a JOIN named b ON a.claim_id = b.claim_id AND a.entity_kind <> b.entity_kind
    GROUP BY ALL
), entities AS MATERIALIZED (
    SELECT entity_kind, entity_id, count(*) AS claim_count, avg(ensemble_score) AS own_risk FROM named GROUP BY ALL
), spread AS (
    SELECT entity_kind, entity_id, claim_count, 0::BIGINT AS neighbour_count, own_risk, own_risk AS network_risk, 0 AS step
    FROM entities
    UNION ALL
    SELECT e.entity_kind, e.entity_id, e.claim_count, count(*), e.own_risk,
           0.5 * e.own_risk + 0.5 * sum(weight * s.network_risk) / sum(weight), s.step + 1
    FROM entities e
    JOIN links l ON l.entity_kind = e.entity_kind AND l.entity_id = e.entity_id
    JOIN spread s ON s.entity_kind = l.other_kind AND s.entity_id = l.other_id
    WHERE s.step < 45
    GROUP BY e.entity_kind, e.entity_id, e.claim_count, e.own_risk, s.step
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 45
