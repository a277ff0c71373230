WITH measured AS (
  SELECT row_no, label, unnest(range(7)) AS place,
         unnest(['n', 'p', 'k', 'temperature', 'humidity', 'ph', 'rainfall']) AS measure,
         unnest([n, p, k, temperature, humidity, ph, rainfall]) AS x
  FROM (SELECT *, row_number() OVER (ORDER BY reading_id) AS row_no FROM {{clean_readings}} WHERE label IS NOT NULL)
), pairs AS (
  SELECT a.label, a.measure AS measure_a, b.measure AS measure_b,
         if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
  FROM measured a JOIN measured b ON a.row_no = b.row_no AND a.place < b.place
)
SELECT label, measure_a, measure_b, count(x) AS pair_rows,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)
            THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS correlation
FROM pairs
GROUP BY label, measure_a, measure_b
