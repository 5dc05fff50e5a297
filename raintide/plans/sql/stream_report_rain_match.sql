-- uses: current_readings
SELECT report_id, nomeestacao, reported_at, count(valor) AS n_readings,
  CAST(sum(mm) AS DOUBLE) AS rain_mm, max(datahora) AS last_reading_at
FROM (SELECT DISTINCT * FROM flood_reports)
LEFT JOIN (FROM current_readings WHERE valor IS NOT NULL)
  ON nome = nomeestacao AND datahora <= reported_at AND datahora > reported_at - INTERVAL 2 HOUR
WHERE nomeestacao IS NOT NULL AND reported_at IS NOT NULL
GROUP BY ALL
