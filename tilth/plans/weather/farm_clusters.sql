WITH RECURSIVE placed AS (
  SELECT * FROM farms WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), links AS (
  SELECT a.farm_id AS here, b.farm_id AS there
  FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
  WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 0.3
), reached AS (
  SELECT farm_id, farm_id AS other FROM placed
  UNION
  SELECT farm_id, there FROM reached JOIN links ON other = here
)
SELECT farm_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY farm_id
