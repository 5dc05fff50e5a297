-- uses: rain_lines
SELECT * EXCLUDE (is_daily, has_columns, overlong, raw_time, bad_cell)
FROM rain_lines
WHERE file_name GLOB 'chuva_*_2024-06-16.csv'
QUALIFY bool_and(has_columns AND NOT overlong AND NOT bad_cell) OVER (PARTITION BY file_name)
  AND CAST(datahora AS DATE) = DATE '2024-06-16'
