-- uses: reported_hours
SELECT batch, hour_start, strftime(hour_start, '%Y-%m-%d') AS data,
  strftime(hour_start, '%H:00:00') AS hora_ref, nomeestacao,
  CAST(short_sum AS DOUBLE) AS chuva_10min, CAST(long_sum AS DOUBLE) AS chuva_2h,
  CAST(6 * short_sum + long_sum AS DOUBLE) AS vp
FROM (
  SELECT batch, nomeestacao,
    unnest(generate_series(min(r.hour_start), max(r.hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM reported_hours r
  GROUP BY batch, nomeestacao, CAST(r.hour_start AS DATE)
)
LEFT JOIN reported_hours USING (batch, nomeestacao, hour_start)
