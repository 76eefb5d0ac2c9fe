WITH opioids AS (
    SELECT * FROM claims WHERE mme_factor > 0 AND quantity > 0 AND days_supply > 0
), doses AS (
    SELECT member_id, day, round(sum(mme_factor * quantity / days_supply), 6) AS dose
    FROM (SELECT *, service_date + unnest(range(days_supply))::INT AS day FROM opioids)
    GROUP BY member_id, day
), totals AS (
    SELECT member_id, count(*) AS opioid_claims, sum(mme_factor * quantity) AS mme FROM opioids GROUP BY member_id
)
SELECT member_id, opioid_claims,
       count(*) AS covered_days,
       mme / count(*) AS avg_daily_mme,
       max(dose) AS peak_daily_mme,
       first(day ORDER BY dose DESC, day) AS peak_date,
       count(*) FILTER (dose > 90) AS days_over_90
FROM totals JOIN doses USING (member_id)
GROUP BY member_id, opioid_claims, mme
