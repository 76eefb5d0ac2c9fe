-- Each claim with the yes-or-no facts that many definitions share.
SELECT *,
       dea_schedule IS DISTINCT FROM 'NONE' AS controlled,
       isodow(service_date) >= 6 AS weekend,
       submit_hour < 8 OR submit_hour > 18 AS after_hours
FROM claims
