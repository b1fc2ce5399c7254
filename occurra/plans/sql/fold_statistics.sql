-- Test size and outcome rate per fold; the training side is the same result's other folds.
WITH f AS (
  SELECT result_id, CAST(fold AS INTEGER) AS fold, COUNT(*) AS n, SUM(y_true) AS pos
  FROM fold_predictions GROUP BY result_id, fold),
t AS (SELECT result_id, SUM(n) AS tn, SUM(pos) AS tp FROM f GROUP BY result_id)
SELECT f.result_id, f.fold, f.n AS num_test_rows, f.pos / f.n AS incidence_rate_test,
       CAST(t.tn - f.n AS BIGINT) AS num_train_rows,
       (t.tp - f.pos) / NULLIF(t.tn - f.n, 0) AS incidence_rate_train
FROM f JOIN t USING (result_id)
