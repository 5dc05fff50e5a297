-- uses: tide_lines
SELECT file_name, line_no, line_text FROM tide_lines WHERE NOT is_marker AND NOT is_blank
