-- uses: current_readings
WITH weeks AS (
  SELECT CAST(unnest(generate_series(
    date_trunc('week', min(datahora)), date_trunc('week', max(datahora)), INTERVAL 7 DAY
  )) AS DATE) AS week_start
  FROM rain_readings
), daily AS (
  SELECT codestacao AS code, local_date, count(*) AS n, count(*) - count(valor) AS missing,
    count(DISTINCT hour(datahora)) FILTER (valor IS NOT NULL) AS covered
  FROM current_readings
  GROUP BY ALL
)
SELECT codestacao, week_start, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_readings,
  CAST(coalesce(sum(missing), 0) AS BIGINT) AS n_missing,
  CAST(coalesce(sum(covered), 0) AS BIGINT) AS hours_covered,
  count(*) FILTER (covered = 24) AS full_days, hours_covered / 168 AS availability
FROM (SELECT codestacao, unnest((SELECT list(week_start) FROM weeks)) AS week_start FROM gauges)
LEFT JOIN daily ON code = codestacao AND local_date BETWEEN week_start AND week_start + 6
GROUP BY 1, 2
