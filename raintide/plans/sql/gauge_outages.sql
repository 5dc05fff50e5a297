-- uses: current_readings
WITH spans AS (
  SELECT codestacao, datahora AS last_seen,
    lead(datahora) OVER (PARTITION BY codestacao ORDER BY datahora) AS back_at,
    (SELECT max(datahora) FROM rain_readings) AS log_end
  FROM current_readings
  WHERE valor IS NOT NULL
)
SELECT codestacao, last_seen, back_at,
  date_sub('second', last_seen, coalesce(back_at, log_end)) AS gap_seconds
FROM spans
WHERE coalesce(back_at, log_end) > last_seen + INTERVAL 2 HOUR
