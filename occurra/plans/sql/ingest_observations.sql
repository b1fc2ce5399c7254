-- The clean event table: per event_id the latest delivery (greater recorded_at, then greater
-- cleaned value, NULL lowest; remaining fields only break exact ties), ids trimmed of white
-- space, NaN and the 999999 sentinel nulled; events whose kept delivery lacks an age are left out.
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
  FROM c)
SELECT event_id, medical_record_number, age_in_days, condition_class, context, code, description,
       numeric_value, recorded_at
FROM r WHERE rn = 1 AND age_in_days IS NOT NULL
