-- uses: current_readings, scored_names
WITH summed AS (
  SELECT nome AS nomeestacao, datahora,
    sum(mm) OVER (station RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS short_sum,
    sum(mm) OVER (station RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW) AS long_sum
  FROM current_readings SEMI JOIN scored_names USING (nome)
  WINDOW station AS (PARTITION BY nome ORDER BY epoch_us(datahora))
), hourly AS (
  SELECT nomeestacao, date_trunc('hour', datahora) AS hour_start,
    arg_max(short_sum, datahora) AS short_sum, arg_max(long_sum, datahora) AS long_sum
  FROM summed
  GROUP BY ALL
)
SELECT nomeestacao, hour_start, CAST(short_sum AS DOUBLE) AS chuva_10min,
  CAST(long_sum AS DOUBLE) AS chuva_2h, CAST(6 * short_sum + long_sum AS DOUBLE) AS vp
FROM (
  SELECT nomeestacao,
    unnest(generate_series(min(h.hour_start), max(h.hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM hourly h
  GROUP BY nomeestacao
)
LEFT JOIN hourly USING (nomeestacao, hour_start)
