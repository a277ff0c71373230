WITH entries AS (
  SELECT farm_id, updated_on AS valid_from, region, lat, lon, NULL::BIGINT AS form_id FROM farms
  UNION ALL
  SELECT t.farm_id, form_date, t.region, t.lat, t.lon, form_id
  FROM {{typed_forms}} t LEFT JOIN farms f ON t.farm_id = f.farm_id
  WHERE t.farm_id IS NOT NULL AND form_date IS NOT NULL AND abs(t.lat) <= 90 AND abs(t.lon) <= 180
    AND (f.updated_on IS NULL OR f.updated_on < form_date)
  QUALIFY row_number() OVER (PARTITION BY t.farm_id, form_date ORDER BY form_id DESC) = 1
)
SELECT farm_id, valid_from, lead(valid_from) OVER farm AS valid_until,
       last_value(region IGNORE NULLS) OVER farm AS region, lat, lon, form_id
FROM entries
WINDOW farm AS (PARTITION BY farm_id ORDER BY valid_from NULLS FIRST)
