WITH checked AS (
    SELECT prescriber_id, specialty,
           (SELECT bool_or(m.therapeutic_class IS NULL OR m.therapeutic_class IS NOT DISTINCT FROM c.therapeutic_class)
            FROM specialty_class m
            WHERE m.specialty = p.specialty) AS matched
    FROM claims c LEFT JOIN prescribers p USING (prescriber_id)
)
SELECT prescriber_id, specialty,
       count(*) AS total_claims,
       sum(matched::INT)::BIGINT AS matched_claims,
       avg(matched::INT) AS match_ratio
FROM checked
GROUP BY prescriber_id, specialty
