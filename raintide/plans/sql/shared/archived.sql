-- uses: rain_lines
SELECT * EXCLUDE (is_daily, has_columns, overlong, raw_time, bad_cell)
FROM rain_lines
WHERE is_daily AND NOT overlong AND codestacao IS NOT NULL AND datahora IS NOT NULL
