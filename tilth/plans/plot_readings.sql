-- The usable readings that have a farm, a crop and a time.
SELECT * FROM {{clean_readings}} WHERE farm_id IS NOT NULL AND label IS NOT NULL AND ts IS NOT NULL
