SELECT feature,
       count(*) AS claim_count,
       avg(abs(contribution)) AS mean_abs_contribution,
       row_number() OVER (ORDER BY round(mean_abs_contribution, 9) DESC, feature)::INT AS importance_rank,
       importance_rank <= 15 AS in_top_list
FROM (SELECT DISTINCT * FROM contributions)
GROUP BY feature
