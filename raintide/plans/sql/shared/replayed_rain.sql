-- uses: scored_readings
-- The current readings, and for each hour those that were current when it ended.
SELECT * FROM scored_readings
UNION ALL
SELECT CAST(seen_in AS VARCHAR), nome, datahora, valor
FROM (
  SELECT *, date_trunc('hour', datahora) + to_hours(unnest([0, 1, 2, 3])) AS seen_in
  FROM rain_readings
)
WHERE stored_at < seen_in + INTERVAL 1 HOUR
QUALIFY seq = max(seq) OVER (PARTITION BY codestacao, datahora, seen_in)
