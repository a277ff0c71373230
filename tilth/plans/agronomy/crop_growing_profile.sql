SELECT label, measure, count(*) AS value_count, avg(x) AS mean,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.95) AS p95
FROM {{clean_readings}} UNPIVOT (x FOR measure IN (n, p, k, temperature, humidity, ph, rainfall))
WHERE label IS NOT NULL
GROUP BY label, measure
