WITH placed AS (
  SELECT farm_id, label, ph, cells_per_degree,
         floor(cells_per_degree * lat)::BIGINT AS cell_lat, floor(cells_per_degree * lon)::BIGINT AS cell_lon
  FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM {{status_rows}})
  WHERE farm_id IS NOT NULL AND label IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT cells_per_degree, cell_lat, cell_lon, count(*) AS points, count(DISTINCT farm_id) AS farms, avg(ph) AS avg_ph,
       first(label ORDER BY label_points DESC, label) AS top_label
FROM (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_lat, cell_lon, label) AS label_points FROM placed)
GROUP BY ALL
