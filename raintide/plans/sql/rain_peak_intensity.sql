-- uses: measured_rain
SELECT DISTINCT ON (codestacao, duration_minutes) codestacao, duration_minutes,
  CAST(total AS DOUBLE) AS peak_mm, datahora AS peak_end,
  peak_mm * 60 / duration_minutes AS mm_per_hour
FROM (
  SELECT *, sum(mm) OVER (
    PARTITION BY codestacao, duration_minutes ORDER BY epoch_us(datahora)
    RANGE BETWEEN CAST(duration_minutes AS BIGINT) * 60000000 - 1 PRECEDING AND CURRENT ROW
  ) AS total
  FROM (SELECT *, unnest([10, 30, 60, 120, 360, 1440]) AS duration_minutes FROM measured_rain)
)
ORDER BY total DESC, datahora
