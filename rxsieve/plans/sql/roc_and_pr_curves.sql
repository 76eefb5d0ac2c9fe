-- uses: detector_curves
SELECT * FROM detector_curves WHERE model_name <> 'rules'
