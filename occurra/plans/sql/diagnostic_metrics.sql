-- Specificity, sensitivity, PPV and NPV per result and fold; a zero denominator gives NULL.
WITH c AS (
  SELECT result_id, CAST(fold AS INTEGER) AS fold,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM fold_predictions GROUP BY result_id, fold)
SELECT result_id, fold,
       tn / NULLIF(tn + fp, 0) AS specificity,
       tp / NULLIF(tp + fn, 0) AS sensitivity,
       tp / NULLIF(tp + fp, 0) AS ppv,
       tn / NULLIF(tn + fn, 0) AS npv
FROM c
