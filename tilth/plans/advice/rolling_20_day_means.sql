WITH used AS {{plot_readings}}
SELECT d.farm_id, d.label, d.date, count(*) AS readings, count(DISTINCT r.date)::INT AS "days",
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(ph) AS avg_ph
FROM (SELECT DISTINCT farm_id, label, date FROM used) d
JOIN used r ON d.farm_id = r.farm_id AND d.label = r.label AND r.date BETWEEN d.date - 19 AND d.date
GROUP BY d.farm_id, d.label, d.date
