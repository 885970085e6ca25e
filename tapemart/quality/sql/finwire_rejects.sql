SELECT file_name, batch_no, line_no, line, bad_field FROM checked_lines WHERE bad_field IS NOT NULL
