SELECT coalesce(uf, '?') AS uf, span_start, count(*) AS n_responses,
  count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
  count(*) FILTER (http_status < 400 AND contains(body, 'Nenhum resultado foi encontrado'))
    AS n_no_result,
  n_failed / n_responses AS failure_rate
FROM (
  SELECT *, date_trunc('hour', landed_at) - to_hours(unnest([0, 1, 2])) AS span_start
  FROM feed_payloads
)
LEFT JOIN gauges USING (codestacao)
GROUP BY 1, 2
