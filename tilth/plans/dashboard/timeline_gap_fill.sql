SELECT farm_id, label, date, source_date, (date - source_date)::INT AS age_days, avg_temp, avg_humidity, avg_ph
FROM (SELECT *, DATE '2025-07-15' - unnest(range(11))::INT AS date
      FROM (SELECT farm_id, label, date AS source_date,
                   avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(ph) AS avg_ph
            FROM {{plot_readings}} GROUP BY ALL))
WHERE source_date <= date
QUALIFY row_number() OVER (PARTITION BY farm_id, label, date ORDER BY source_date DESC) = 1
