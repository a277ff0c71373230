WITH days AS (
  SELECT farm_id, label, date, avg(temperature) AS t, avg(humidity) AS h
  FROM {{plot_readings}} WHERE temperature IS NOT NULL AND humidity IS NOT NULL
  GROUP BY ALL
), last_known AS (
  SELECT farm_id, label, arg_max(t, date) AS last_t, arg_max(h, date) AS last_h
  FROM days WHERE date <= DATE '2025-07-10'
  GROUP BY ALL
)
SELECT (date - DATE '2025-07-10')::INT AS days_ahead, count(*) AS plots,
       avg(abs("temp" - t)) AS temp_error, avg(abs(last_t - t)) AS naive_temp_error,
       avg(abs(humidity - h)) AS humidity_error, avg(abs(last_h - h)) AS naive_humidity_error
FROM {{forecast_rows}} JOIN days USING (farm_id, label, date) JOIN last_known USING (farm_id, label)
GROUP BY date
