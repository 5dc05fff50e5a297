-- uses: file_hours
WITH every_hour AS (
  SELECT file_name, hour_start, am, h.file_name IS NULL AS absent,
    count(am) OVER (PARTITION BY file_name ORDER BY hour_start) AS covered
  FROM (
    SELECT file_name,
      unnest(generate_series(min(f.hour_start), max(f.hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM file_hours f
    GROUP BY file_name
  )
  LEFT JOIN file_hours h USING (file_name, hour_start)
)
SELECT file_name, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
  count(*) AS n_hours, count(*) FILTER (absent) AS n_absent
FROM every_hour
WHERE am IS NULL
GROUP BY file_name, covered
