-- uses: hourly_rain
SELECT codestacao, CAST(hour_start AS DATE) AS local_date, CAST(sum(mm) AS DOUBLE) AS total_mm,
  CAST(sum(n) AS BIGINT) AS n_readings, count(*) AS hours_covered,
  count(*) FILTER (mm > 0) AS wet_hours,
  CAST(hour(first(hour_start ORDER BY mm DESC, hour_start)) AS INT) AS peak_hour,
  CAST(max(mm) AS DOUBLE) AS peak_hour_mm
FROM hourly_rain
GROUP BY ALL
