-- Each claim with its delivery, and whether an earlier delivery had closed its day.
WITH dealt AS (
    SELECT *, (12 * (row_number() OVER (ORDER BY right(claim_id, 8), claim_id) - 1) // count(*) OVER ())::INT AS delivery_no
    FROM claims
), clocks AS (
    SELECT delivery_no,
           max(max(service_date)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM dealt
    GROUP BY delivery_no
)
SELECT dealt.*, coalesce(latest - service_date > 30, false) AS is_late FROM dealt JOIN clocks USING (delivery_no)
