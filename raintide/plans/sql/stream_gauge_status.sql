SELECT codestacao, max(datahora) AS last_at,
  first(valor ORDER BY datahora DESC, seq DESC) AS last_valor, count(seq) AS n_deliveries,
  CASE
    WHEN count(seq) = 0 THEN 'never'
    WHEN max(datahora) + INTERVAL 2 HOUR < (SELECT max(stored_at) FROM rain_readings) THEN 'silent'
    ELSE 'reporting'
  END AS status
FROM rain_readings FULL JOIN gauges USING (codestacao)
GROUP BY 1
