SELECT * EXCLUDE (file_name) FROM {{typed_lines}}
