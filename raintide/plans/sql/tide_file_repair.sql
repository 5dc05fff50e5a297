-- uses: tide_lines
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY t.line_no) AS line_no,
  t.line_no AS source_line_no, line_text
FROM tide_lines t
WHERE NOT is_marker
