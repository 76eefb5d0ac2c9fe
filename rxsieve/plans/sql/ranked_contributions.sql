SELECT *,
       row_number() OVER (PARTITION BY claim_id ORDER BY abs(contribution) DESC, feature)::INT AS contribution_rank
FROM (SELECT DISTINCT * FROM contributions)
