-- AUROC per result and fold, counted over every (positive, negative) pair of the fold:
-- the share where the positive scores higher, ties counting one half; NULL without both classes.
WITH g AS (SELECT DISTINCT result_id, fold FROM fold_predictions),
pos AS (SELECT result_id, fold, y_prob FROM fold_predictions WHERE y_true = 1),
neg AS (SELECT result_id, fold, y_prob FROM fold_predictions WHERE y_true = 0),
pairs AS (
  SELECT p.result_id, p.fold,
         AVG(CASE WHEN p.y_prob > n.y_prob THEN 1.0 WHEN p.y_prob = n.y_prob THEN 0.5 ELSE 0.0 END) AS auc
  FROM pos p JOIN neg n ON p.result_id = n.result_id AND p.fold = n.fold
  GROUP BY p.result_id, p.fold)
SELECT g.result_id, CAST(g.fold AS INTEGER) AS fold, CAST(pairs.auc AS DOUBLE) AS auc_roc
FROM g LEFT JOIN pairs ON g.result_id = pairs.result_id AND g.fold = pairs.fold
