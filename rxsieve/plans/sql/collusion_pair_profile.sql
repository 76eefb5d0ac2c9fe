-- uses: claim_facts
SELECT prescriber_id, pharmacy_id,
       count(*) AS pair_claims,
       avg(controlled::INT) AS controlled_ratio,
       avg(after_hours::INT) AS after_hours_ratio,
       CASE WHEN stddev_samp(pair_claims) OVER () = 0 THEN 0
            ELSE (pair_claims - avg(pair_claims) OVER ()) / stddev_samp(pair_claims) OVER ()
       END AS volume_zscore,
       prescribers.state AS prescriber_state,
       pharmacies.state AS pharmacy_state,
       prescribers.state <> pharmacies.state AS geo_mismatch
FROM claim_facts LEFT JOIN prescribers USING (prescriber_id) LEFT JOIN pharmacies USING (pharmacy_id)
GROUP BY prescriber_id, pharmacy_id, prescribers.state, pharmacies.state
