SELECT * FROM {{hourly_health}}
