SELECT * EXCLUDE (received_at) FROM {{status_rows}}
