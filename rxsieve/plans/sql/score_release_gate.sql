-- uses: score_checks, model_report
WITH leads AS (
    SELECT model_name, (SELECT f1_score FROM model_report WHERE model_name = 'ensemble') - f1_score AS ahead
    FROM model_report
)
SELECT check_name, violations::DOUBLE AS observed, passed
FROM score_checks
WHERE check_name IN ('forest_range', 'forest_binary', 'boosted_range', 'ensemble_range')
UNION ALL SELECT 'boosted_f1', f1_score, f1_score >= 0.60 FROM model_report WHERE model_name = 'boosted'
UNION ALL SELECT 'boosted_recall', recall_score, recall_score >= 0.70 FROM model_report WHERE model_name = 'boosted'
UNION ALL SELECT 'ensemble_f1', f1_score, f1_score >= 0.65 FROM model_report WHERE model_name = 'ensemble'
UNION ALL SELECT 'ensemble_roc_auc', roc_auc, roc_auc >= 0.85 FROM model_report WHERE model_name = 'ensemble'
UNION ALL SELECT 'beats_' || model_name, ahead, ahead > 0 FROM leads WHERE model_name IN ('forest', 'rules')
