WITH newest AS (
  SELECT * FROM {{typed_forms}}
  WHERE farm_id IS NOT NULL AND form_date IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
  QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY form_date DESC, form_id DESC) = 1
), changed AS (
  SELECT n.farm_id, coalesce(n.region, f.region) AS region, n.lat, n.lon, n.form_date AS updated_on,
         CASE WHEN f.farm_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
  FROM newest n LEFT JOIN farms f ON n.farm_id = f.farm_id
  WHERE f.updated_on IS NULL OR f.updated_on < n.form_date
)
SELECT * FROM changed
UNION ALL
SELECT farm_id, region, lat, lon, updated_on, 'kept' FROM farms WHERE farm_id NOT IN (SELECT farm_id FROM changed)
