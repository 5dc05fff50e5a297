SELECT *, TRY_CAST(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS file_date,
  file_name GLOB 'chuva_*.csv' AND file_date IS NOT NULL AS is_daily
FROM rain_files
