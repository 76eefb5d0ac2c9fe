-- uses: what_if_points, what_if_margins
WITH steps AS (
    SELECT changed, step, count(*) AS claim_count, avg(margin) AS mean_margin,
           avg(1 / (1 + exp(-margin))) AS mean_probability, count(*) FILTER (margin >= -1e-12) AS flagged_claims
    FROM what_if_margins
    GROUP BY changed, step
)
SELECT changed AS feature, point_no, feature_value, steps.* EXCLUDE (changed, step)
FROM what_if_points JOIN steps USING (changed, step)
