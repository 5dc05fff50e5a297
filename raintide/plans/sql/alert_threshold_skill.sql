-- uses: timed_history
WITH cases AS (
  SELECT nivel_risco_valor AS score, EXISTS (
    SELECT 1 FROM flood_reports r
    WHERE r.nomeestacao = h.nomeestacao AND date_trunc('hour', reported_at) = hour_start
  ) AS flooded
  FROM timed_history h
)
SELECT CAST(t AS INT) AS threshold, count(*) FILTER (flooded AND score > t) AS hits,
  count(*) FILTER (flooded AND score <= t) AS misses,
  count(*) FILTER (NOT flooded AND score > t) AS false_alarms,
  count(*) FILTER (NOT flooded AND score <= t) AS correct_quiet,
  hits / nullif(hits + misses, 0) AS detection_rate,
  false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
  hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM generate_series(10, 150, 10) AS limits(t) LEFT JOIN cases ON true
GROUP BY t
