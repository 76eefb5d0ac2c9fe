SELECT claim_id, pharmacy_id, dispensing_fee,
       (rank() OVER by_fee + count(*) OVER by_fee) / 2 / count(*) OVER () AS fee_percentile
FROM claims
WINDOW by_fee AS (ORDER BY dispensing_fee)
