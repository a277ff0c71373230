-- Each sample line's cells without their quotes, and whether it consists of exactly eight of them.
SELECT line_id, file_name, line_no,
       len(raw) = 8 AND array_to_string(raw, ',') = line_text AS well_shaped,
       [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END FOR cell IN raw] AS cells
FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw FROM sample_lines)
