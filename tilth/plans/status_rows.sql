-- The latest usable reading per farm and crop.
SELECT * FROM {{clean_readings}}
QUALIFY row_number() OVER (PARTITION BY farm_id, label ORDER BY ts DESC NULLS LAST, reading_id DESC) = 1
