-- uses: rain_lines
SELECT * EXCLUDE (is_daily, has_columns, overlong, raw_time, bad_cell),
  CASE
    WHEN overlong THEN 'overlong'
    WHEN codestacao IS NULL THEN 'no_gauge'
    WHEN datahora IS NULL THEN 'no_valid_time'
  END AS refusal
FROM rain_lines
WHERE is_daily
