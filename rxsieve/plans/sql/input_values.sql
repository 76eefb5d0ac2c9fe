-- uses: model_inputs
SELECT * FROM model_inputs UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (claim_id))))
