SELECT file_name, coalesce(line, '') AS line FROM loaded_lines
