SELECT prescriber_id, pharmacy_id,
       count(*) AS pair_claims,
       (sum(count(*)) OVER (PARTITION BY prescriber_id))::BIGINT AS total_claims,
       pair_claims / total_claims AS prescriber_share,
       pair_claims / sum(count(*)) OVER (PARTITION BY pharmacy_id) AS pharmacy_share
FROM claims
GROUP BY prescriber_id, pharmacy_id
QUALIFY prescriber_share > 0.5
