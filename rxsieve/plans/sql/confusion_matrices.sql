-- uses: model_report
SELECT model_name, true_negatives, false_positives, false_negatives, true_positives,
       true_negatives / claims AS tn_share,
       false_positives / claims AS fp_share,
       false_negatives / claims AS fn_share,
       true_positives / claims AS tp_share,
       false_positive_rate, false_negative_rate
FROM (SELECT *, (SELECT greatest(1, count(*)) FROM claim_history) AS claims FROM model_report)
WHERE model_name <> 'rules'
