-- uses: hourly_index, hourly_tide, classes
SELECT data, hora_ref, nomeestacao, vp, am, score AS nivel_risco_valor,
  label AS classificacao_risco, batch, hour_start
FROM (
  SELECT *, round_even(vp * am * 100, 0) / 100 AS score
  FROM hourly_index LEFT JOIN hourly_tide USING (hour_start)
)
LEFT JOIN classes ON score > above AND score <= up_to
