-- Accuracy, precision, recall and F1 per result and fold; a zero denominator gives 0.
WITH c AS (
  SELECT result_id, CAST(fold AS INTEGER) AS fold,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM fold_predictions GROUP BY result_id, fold)
SELECT result_id, fold,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
