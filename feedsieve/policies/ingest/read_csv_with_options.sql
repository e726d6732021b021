SELECT * EXCLUDE (line_id) FROM (${typed_csv_lines})
