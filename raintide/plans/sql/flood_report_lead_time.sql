-- uses: timed_history
WITH ended AS (
  SELECT nomeestacao AS station, hour_start + INTERVAL 1 HOUR AS hour_end,
    nivel_risco_valor AS score
  FROM timed_history
  WHERE nivel_risco_valor IS NOT NULL
)
SELECT report_id, nomeestacao, reported_at, max(hour_end) AS last_hour_end,
  arg_max(score, hour_end) AS last_score, min(hour_end) FILTER (score > 30) AS warned_at,
  date_sub('second', warned_at, reported_at) AS lead_seconds
FROM flood_reports
LEFT JOIN ended
  ON station = nomeestacao AND hour_end BETWEEN reported_at - INTERVAL 6 HOUR AND reported_at
WHERE nomeestacao IS NOT NULL AND reported_at IS NOT NULL
GROUP BY 1, 2, 3
