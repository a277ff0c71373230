-- The last update or withdrawal of each reading.
SELECT * FROM reading_fixes
WHERE fix_kind IN ('update', 'delete')
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY fixed_at DESC, fix_id DESC) = 1
