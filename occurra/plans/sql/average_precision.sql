-- Average precision per result and fold: over distinct scores from highest down, the sum of
-- (recall gained) x (precision) for the rule y_prob >= score; NULL for folds without positives.
WITH g AS (SELECT DISTINCT result_id, fold FROM fold_predictions),
tot AS (SELECT result_id, fold, COUNT(*) FILTER (WHERE y_true = 1) AS p FROM fold_predictions GROUP BY result_id, fold),
d AS (SELECT result_id, fold, y_prob AS s, COUNT(*) FILTER (WHERE y_true = 1) AS pos, COUNT(*) AS cnt
      FROM fold_predictions WHERE y_prob IS NOT NULL GROUP BY result_id, fold, y_prob),
c AS (SELECT result_id, fold, s,
             SUM(pos) OVER (PARTITION BY result_id, fold ORDER BY s DESC) AS tp,
             SUM(cnt) OVER (PARTITION BY result_id, fold ORDER BY s DESC) AS pp
      FROM d),
pts AS (SELECT c.result_id, c.fold, c.tp, c.pp, tot.p,
               COALESCE(LAG(c.tp) OVER (PARTITION BY c.result_id, c.fold ORDER BY c.s DESC), 0) AS prev_tp
        FROM c JOIN tot ON c.result_id = tot.result_id AND c.fold = tot.fold
        WHERE tot.p > 0),
ap AS (SELECT result_id, fold, SUM((tp - prev_tp) / p * (tp / pp)) AS ap FROM pts GROUP BY result_id, fold)
SELECT g.result_id, CAST(g.fold AS INTEGER) AS fold, CAST(ap.ap AS DOUBLE) AS average_precision
FROM g LEFT JOIN ap ON g.result_id = ap.result_id AND g.fold = ap.fold
