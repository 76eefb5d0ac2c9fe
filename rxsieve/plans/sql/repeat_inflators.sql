-- uses: inflated_quantities
SELECT pharmacy_id,
       count(*) AS total_claims,
       count(*) FILTER (inflated) AS inflated_claims,
       inflated_claims / total_claims AS inflated_rate,
       sum(total_cost) FILTER (inflated) AS inflated_cost,
       count(DISTINCT strftime(service_date, '%Y-%m')) FILTER (inflated) AS inflated_months,
       max(service_date) FILTER (inflated) AS last_inflated_date
FROM (SELECT *, claim_id IN (SELECT claim_id FROM inflated_quantities) AS inflated FROM claims)
GROUP BY pharmacy_id
HAVING inflated_claims >= 2
