SELECT label, trim(lower(label), ' ') AS clean_label, count(*) AS row_count FROM farm_readings GROUP BY label
