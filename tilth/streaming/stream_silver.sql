SELECT DISTINCT * EXCLUDE (multiplier_id, received_at) FROM {{clean_readings}}
