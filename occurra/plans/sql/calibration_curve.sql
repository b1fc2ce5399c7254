-- Observed outcome rate against mean predicted probability in ten equal-width bins per result;
-- a probability of 1.0 falls in the last bin.
SELECT result_id, CAST(LEAST(FLOOR(y_prob * 10), 9) AS INTEGER) AS bin, COUNT(*) AS n,
       AVG(y_prob) AS mean_prob, AVG(CAST(y_true AS DOUBLE)) AS observed_rate
FROM fold_predictions
GROUP BY result_id, CAST(LEAST(FLOOR(y_prob * 10), 9) AS INTEGER)
