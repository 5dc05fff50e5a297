-- uses: dated_files, rain_lines, scored_names
SELECT file_name, f.file_date,
  CASE
    WHEN NOT f.is_daily THEN 'ignored'
    WHEN count(line_no) = 0 THEN 'empty'
    WHEN NOT bool_and(has_columns) THEN 'bad_header'
    WHEN bool_or(overlong OR (bad_cell AND nome IN (FROM scored_names))) THEN 'bad_row'
    ELSE 'ok'
  END AS verdict,
  count(line_no) AS n_lines
FROM dated_files f LEFT JOIN rain_lines USING (file_name)
GROUP BY file_name, f.file_date, f.is_daily
