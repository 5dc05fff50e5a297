-- uses: strict_heights
SELECT file_name, line_no, strftime(datahora, '%Y-%m-%d') AS data,
  strftime(datahora, '%H:00:00') AS hora_ref, am
FROM strict_heights
