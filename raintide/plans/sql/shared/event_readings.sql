-- uses: current_readings
SELECT *,
  max(if(opens, datahora, NULL)) OVER (PARTITION BY codestacao ORDER BY datahora) AS start_at
FROM (
  SELECT codestacao, datahora, valor, mm,
    coalesce(datahora > lag(datahora) OVER gauge + INTERVAL 6 HOUR, true) AS opens
  FROM current_readings
  WHERE valor > 0
  WINDOW gauge AS (PARTITION BY codestacao ORDER BY datahora)
)
