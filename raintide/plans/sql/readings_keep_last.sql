SELECT codestacao, datahora, seq, stored_at, cidade, id_sensor, latitude, longitude, nome,
  sensor_offset, qualificacao, uf, valor, count(*) OVER reading AS n_deliveries
FROM rain_readings
WINDOW reading AS (PARTITION BY codestacao, datahora)
QUALIFY seq = max(seq) OVER reading
