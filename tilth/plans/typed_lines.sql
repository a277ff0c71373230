-- Each sample line below a header, with its status and, if that is ok, its values.
SELECT line_id, file_name, status,
       good[1]::INT AS n, good[2]::INT AS p, good[3]::INT AS k,
       good[4]::DOUBLE AS temperature, good[5]::DOUBLE AS humidity, good[6]::DOUBLE AS ph, good[7]::DOUBLE AS rainfall,
       CASE WHEN status = 'ok' THEN nullif(cells[8], '') END AS label
FROM (SELECT *,
             CASE WHEN NOT well_shaped THEN 'bad_shape'
                  WHEN len([x FOR x IN numbers[1:3] IF x IS NOT NULL AND TRY_CAST(x AS INT) IS NULL]) > 0
                    OR len([x FOR x IN numbers[1:3] IF NOT regexp_full_match(x, '[+-]?\d+')]) > 0
                    OR len([x FOR x IN numbers[4:7] IF NOT regexp_full_match(x, '[+-]?\d+(\.\d+)?')]) > 0
                  THEN 'bad_number'
                  ELSE 'ok' END AS status,
             CASE WHEN status = 'ok' THEN numbers END AS good
      FROM (SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN cells] AS numbers
            FROM {{line_cells}} WHERE line_no <> 1))
