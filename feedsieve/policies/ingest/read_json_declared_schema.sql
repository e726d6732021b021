SELECT * EXCLUDE (line_id) FROM (${typed_json_lines})
