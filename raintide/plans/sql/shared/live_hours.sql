-- uses: hourly_index, classes
SELECT data, hora_ref, nomeestacao,
  CAST(row_number() OVER (PARTITION BY nomeestacao, hour_start ORDER BY tide_order) AS INT)
    AS tide_no,
  chuva_10min, chuva_2h, vp, am, coalesce(vp * am, 0) AS nivel_risco_valor,
  label AS classificacao_risco
FROM hourly_index
LEFT JOIN tide ON date_trunc('hour', datahora) = hour_start
JOIN classes ON coalesce(vp * am, 0) > above AND coalesce(vp * am, 0) <= up_to
WHERE EXISTS (SELECT 1 FROM tide)
