-- uses: event_readings
WITH running AS (
  SELECT *, 2 * sum(mm) OVER (event ORDER BY datahora) >= sum(mm) OVER event AS past_half
  FROM event_readings
  WINDOW event AS (PARTITION BY codestacao, start_at)
)
SELECT codestacao, start_at, max(datahora) AS end_at, count(*) AS n_readings,
  CAST(sum(mm) AS DOUBLE) AS total_mm, max(valor) AS peak_mm,
  first(datahora ORDER BY valor DESC, datahora) AS peak_at,
  min(datahora) FILTER (past_half) AS half_at,
  date_sub('second', lag(max(datahora)) OVER (PARTITION BY codestacao ORDER BY start_at), start_at)
    AS dry_seconds_before
FROM running
GROUP BY codestacao, start_at
