-- Net benefit per result and fold at thresholds t = i / 100, i = 1..99: each row is compared
-- with every threshold; a row is called positive when y_prob >= t.
WITH th AS (SELECT CAST(i AS DOUBLE) / 100 AS t FROM range(1, 100) r(i)),
c AS (
  SELECT p.result_id, CAST(p.fold AS INTEGER) AS fold, th.t,
         CAST(COUNT(*) AS DOUBLE) AS n,
         COUNT(*) FILTER (WHERE p.y_prob >= th.t AND p.y_true = 1) AS tp,
         COUNT(*) FILTER (WHERE p.y_prob >= th.t AND p.y_true = 0) AS fp,
         COUNT(*) FILTER (WHERE p.y_true = 1) AS pos,
         COUNT(*) FILTER (WHERE p.y_true = 0) AS neg
  FROM fold_predictions p CROSS JOIN th
  GROUP BY p.result_id, p.fold, th.t)
SELECT result_id, fold, t AS threshold,
       tp / n - fp / n * (t / (1 - t)) AS net_benefit,
       (neg - fp) / n - (pos - tp) / n * ((1 - t) / t) AS net_benefit_untreated,
       pos / n - neg / n * (t / (1 - t)) AS treat_all
FROM c
