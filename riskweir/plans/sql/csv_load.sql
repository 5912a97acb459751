SELECT * EXCLUDE (line_number) FROM (${accepted_export_lines})
