WITH used AS (
  SELECT * REPLACE (trim(lower(label), ' ') AS label)
  FROM (SELECT 1 AS in_field, label, n, p, k, temperature, humidity, ph, rainfall FROM farm_readings
        UNION ALL SELECT 0, label, n, p, k, temperature, humidity, ph, rainfall FROM crop_samples)
  WHERE label IS NOT NULL AND n IS NOT NULL AND p IS NOT NULL AND k IS NOT NULL AND isfinite(ph) AND ph BETWEEN 0 AND 14
), shares AS (
  SELECT label, measure, in_field,
         sum(in_field) OVER (crop ORDER BY x) / sum(in_field) OVER crop AS field_share,
         sum(1 - in_field) OVER (crop ORDER BY x) / sum(1 - in_field) OVER crop AS lab_share
  FROM used UNPIVOT (x FOR measure IN (n, p, k, temperature, humidity, ph, rainfall))
  WHERE isfinite(x)
  WINDOW crop AS (PARTITION BY label, measure)
)
SELECT label, measure, sum(in_field)::BIGINT AS field_values, sum(1 - in_field)::BIGINT AS lab_values,
       max(abs(field_share - lab_share)) AS max_gap
FROM shares
GROUP BY label, measure
HAVING field_values > 0 AND lab_values > 0
