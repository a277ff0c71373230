SELECT region, count(*) AS row_count FROM {{status_rows}} GROUP BY region
