-- uses: event_readings
SELECT codestacao, start_at, max(datahora) AS end_at, count(*) AS n_readings,
  CAST(sum(mm) AS DOUBLE) AS total_mm, max(last_heard) <= end_at + INTERVAL 6 HOUR AS is_open
FROM event_readings
JOIN (SELECT codestacao, max(datahora) AS last_heard FROM rain_readings GROUP BY ALL)
  USING (codestacao)
GROUP BY 1, 2
