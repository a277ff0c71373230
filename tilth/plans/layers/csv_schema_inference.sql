WITH placed AS (
  SELECT file_name, place::INT AS "position",
         CASE WHEN line_no = 1 THEN nullif(cells[place], '') END AS header,
         CASE WHEN line_no <> 1 AND well_shaped THEN trim(cells[place], ' ') END AS cell
  FROM (SELECT *, unnest(range(1, 9)) AS place FROM {{line_cells}})
), counted AS (
  SELECT file_name, "position", max(header) AS column_name,
         count(*) FILTER (cell = '') AS empty_cells,
         count(*) FILTER (cell <> '') AS filled,
         count(*) FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS numbers,
         count(*) FILTER (regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INT) IS NOT NULL) AS ints,
         count(*) FILTER (regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) AS bigints
  FROM placed GROUP BY ALL
)
SELECT file_name, "position", column_name,
       CASE WHEN numbers < filled OR numbers = 0 THEN 'string'
            WHEN ints = numbers THEN 'int' WHEN bigints = numbers THEN 'bigint' ELSE 'double' END AS inferred_type,
       empty_cells, filled - numbers AS text_cells
FROM counted
