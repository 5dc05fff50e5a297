SELECT file_name, line_no, line_text, line_text[:4] IN ('<<<<', '====', '>>>>') AS is_marker,
  regexp_full_match(line_text, '\s*') AS is_blank
FROM (
  SELECT file_name, len(lines) AS pieces, unnest(lines) AS line_text,
    generate_subscripts(lines, 1) AS line_no
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM tide_files)
)
WHERE line_no < pieces OR line_text <> ''
