-- Each plot's latest region, and its means over the 20 days up to its latest reading.
SELECT farm_id, label, any_value(last_region) AS region, avg(temperature) AS avg_temp, avg(ph) AS avg_ph
FROM (SELECT *, first_value(region) OVER newest AS last_region, first_value(date) OVER newest AS last_date
      FROM {{plot_readings}}
      WINDOW newest AS (PARTITION BY farm_id, label ORDER BY ts DESC, reading_id DESC))
WHERE date > last_date - 20
GROUP BY ALL
