-- Distinct coded events (diagnoses, drugs, procedures) per occurrence, window and code, for the
-- windows [-360,-1], [-180,-1] and [-90,-1] of days before the index event; events cleaned as in
-- the clean event table. An event without a context or code has no feature name and is skipped.
WITH c AS (
  SELECT event_id,
         regexp_replace(medical_record_number, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS medical_record_number,
         age_in_days, condition_class, context, code, description,
         CASE WHEN isnan(numeric_value) OR numeric_value = 999999.0 THEN NULL ELSE numeric_value END AS numeric_value,
         recorded_at
  FROM observations),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY recorded_at DESC NULLS LAST,
         numeric_value DESC NULLS LAST, medical_record_number DESC NULLS LAST, age_in_days DESC NULLS LAST,
         condition_class DESC NULLS LAST, context DESC NULLS LAST, code DESC NULLS LAST,
         description DESC NULLS LAST) AS rn
  FROM c),
ev AS (SELECT * FROM r WHERE rn = 1 AND age_in_days IS NOT NULL
       AND condition_class IN ('Diagnosis', 'Drug', 'Procedure')
       AND context IS NOT NULL AND code IS NOT NULL),
occ AS (SELECT DISTINCT regexp_replace(medical_record_number, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
          AS medical_record_number, age_in_days FROM index_events),
w AS (SELECT * FROM (VALUES (-360, -1), (-180, -1), (-90, -1)) t(window_start, window_end))
SELECT o.medical_record_number, o.age_in_days, w.window_start, w.window_end,
       'count__' || ev.condition_class || '__' || ev.context || '__' || ev.code AS feature,
       CAST(COUNT(DISTINCT ev.event_id) AS DOUBLE) AS value
FROM occ o JOIN ev ON o.medical_record_number = ev.medical_record_number
JOIN w ON ev.age_in_days - o.age_in_days BETWEEN w.window_start AND w.window_end
GROUP BY ALL
