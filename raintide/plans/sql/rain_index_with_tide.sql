-- uses: scored_readings as rain, hourly_index
SELECT data, hora_ref, nomeestacao,
  CAST(row_number() OVER (PARTITION BY nomeestacao, hour_start ORDER BY tide_order) AS INT)
    AS tide_no,
  vp, am
FROM hourly_index LEFT JOIN tide_hours ON date_trunc('hour', datahora) = hour_start
