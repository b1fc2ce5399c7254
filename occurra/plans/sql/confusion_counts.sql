-- True/false negatives and positives per result and fold; labels other than 0/1 count in none.
SELECT result_id, CAST(fold AS INTEGER) AS fold,
       COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
       COUNT(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
       COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
       COUNT(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
FROM fold_predictions
GROUP BY result_id, fold
