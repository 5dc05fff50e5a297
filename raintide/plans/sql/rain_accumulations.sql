-- uses: measured_rain
WITH bulletins AS (
  SELECT codestacao, unnest(generate_series(
    date_trunc('hour', min(datahora) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
    date_trunc('hour', max(datahora) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
    INTERVAL 1 HOUR)) AS as_of
  FROM measured_rain
  GROUP BY codestacao
)
SELECT b.codestacao, as_of,
  CAST(sum(mm) FILTER (datahora > as_of - INTERVAL 1 HOUR) AS DOUBLE) AS mm_1h,
  CAST(sum(mm) FILTER (datahora > as_of - INTERVAL 6 HOUR) AS DOUBLE) AS mm_6h,
  CAST(sum(mm) FILTER (datahora > as_of - INTERVAL 24 HOUR) AS DOUBLE) AS mm_24h,
  CAST(sum(mm) AS DOUBLE) AS mm_72h
FROM bulletins b
LEFT JOIN measured_rain r
  ON r.codestacao = b.codestacao AND datahora <= as_of AND datahora > as_of - INTERVAL 72 HOUR
GROUP BY ALL
