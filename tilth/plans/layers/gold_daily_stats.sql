SELECT * EXCLUDE (readings) FROM {{daily_rows}}
