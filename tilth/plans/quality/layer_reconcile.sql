SELECT label, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'missing') AS missing_rows,
       count(*) FILTER (fate = 'out of range') AS out_of_range_rows,
       count(*) FILTER (fate = 'kept') AS silver_rows,
       count(DISTINCT {'farm': farm_id, 'region': region, 'date': date}) FILTER (fate = 'kept') AS daily_rows,
       count(DISTINCT {'farm': farm_id}) FILTER (fate = 'kept') AS status_rows
FROM (SELECT trim(lower(label), ' ') AS label, farm_id, region, ts::DATE AS date,
             CASE WHEN n IS NULL OR p IS NULL OR k IS NULL OR ph IS NULL OR isnan(ph) THEN 'missing'
                  WHEN ph < 0 OR ph > 14 THEN 'out of range' ELSE 'kept' END AS fate
      FROM farm_readings)
GROUP BY label
