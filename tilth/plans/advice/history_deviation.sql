WITH measured AS (
  SELECT * FROM (SELECT farm_id, label, date, temperature, ph FROM {{plot_readings}})
  UNPIVOT (x FOR measure IN (temperature, ph))
), scored AS (
  SELECT d.farm_id, d.label, d.date, d.measure, day_mean, count(x) AS history_values, avg(x) AS history_mean,
         CASE WHEN count(x) >= 10 AND min(x) < max(x) THEN (day_mean - avg(x)) / stddev_samp(x) END AS score
  FROM (SELECT farm_id, label, date, measure, avg(x) AS day_mean FROM measured GROUP BY ALL) d
  LEFT JOIN measured h
    ON d.farm_id = h.farm_id AND d.label = h.label AND d.measure = h.measure
   AND h.date BETWEEN d.date - 20 AND d.date - 1
  GROUP BY d.farm_id, d.label, d.date, d.measure, day_mean
)
SELECT * REPLACE (CASE WHEN abs(score) < 1e-9 THEN 0 ELSE score END AS score) FROM scored
