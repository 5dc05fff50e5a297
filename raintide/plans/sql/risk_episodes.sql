-- uses: timed_history
WITH raised AS (
  SELECT *, hour_start - to_hours(row_number() OVER station) AS episode
  FROM timed_history
  WHERE nivel_risco_valor > 30
  WINDOW station AS (PARTITION BY nomeestacao ORDER BY hour_start)
), episodes AS (
  SELECT nomeestacao, min(hour_start) AS start_at, max(hour_start) + INTERVAL 1 HOUR AS end_at,
    count(*) AS n_hours, max(nivel_risco_valor) AS peak_score,
    first(hour_start ORDER BY nivel_risco_valor DESC, hour_start) AS peak_at
  FROM raised
  GROUP BY nomeestacao, episode
)
SELECT e.*, h.nivel_risco_valor IS NOT NULL AS end_seen
FROM episodes e LEFT JOIN timed_history h ON h.nomeestacao = e.nomeestacao AND hour_start = end_at
