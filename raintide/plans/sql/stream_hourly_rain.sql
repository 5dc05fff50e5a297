SELECT codestacao, date_trunc('hour', datahora) AS hour_start, count(*) AS n_readings,
  CAST(sum(CAST(valor AS DECIMAL(24, 10))) AS DOUBLE) AS total_mm, max(valor) AS max_mm
FROM (
  SELECT * FROM rain_readings
  WHERE CAST(stored_at AS DATE) - CAST(datahora AS DATE) IN (0, 1)
  QUALIFY seq = max(seq) OVER (PARTITION BY codestacao, datahora)
)
GROUP BY ALL
