SELECT * FROM {{daily_rows}} WHERE date IS NOT NULL
