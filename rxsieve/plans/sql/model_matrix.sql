-- uses: model_inputs
SELECT claim_id,
       CASE WHEN stddev_pop(COLUMNS(* EXCLUDE (claim_id))) OVER () < 1e-12 THEN 0
            ELSE (COLUMNS(* EXCLUDE (claim_id)) - avg(COLUMNS(* EXCLUDE (claim_id))) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE (claim_id))) OVER ()
       END
FROM model_inputs
