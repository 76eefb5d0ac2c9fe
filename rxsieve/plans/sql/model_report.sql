-- uses: detector_calls, detector_curves
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM detector_calls
    WINDOW upwards AS (PARTITION BY model_name ORDER BY score)
), counts AS (
    SELECT model_name,
           count(*) FILTER (NOT is_anomaly AND NOT positive) AS tn,
           count(*) FILTER (NOT is_anomaly AND positive) AS fp,
           count(*) FILTER (is_anomaly AND NOT positive) AS fn,
           count(*) FILTER (is_anomaly AND positive) AS tp,
           sum(mean_rank) FILTER (is_anomaly) AS rank_sum
    FROM unnest(['forest', 'boosted', 'rules', 'ensemble']) AS models (model_name) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name
), steps AS (
    SELECT model_name,
           precision_score * (recall_score - lag(recall_score, 1, 0) OVER (PARTITION BY model_name ORDER BY point_no))
               AS area
    FROM detector_curves
)
SELECT model_name, tn AS true_negatives, fp AS false_positives, fn AS false_negatives, tp AS true_positives,
       coalesce(round_even(10000 * fp / nullif(fp + tn, 0), 0) / 10000, 0) AS false_positive_rate,
       coalesce(round_even(10000 * fn / nullif(fn + tp, 0), 0) / 10000, 0) AS false_negative_rate,
       coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       coalesce((rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0), 0) AS roc_auc,
       (SELECT coalesce(sum(area), 0) FROM steps WHERE steps.model_name = counts.model_name) AS pr_auc
FROM counts
