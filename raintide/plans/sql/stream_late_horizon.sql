SELECT codestacao, datahora, cidade, id_sensor, latitude, longitude, nome, sensor_offset,
  qualificacao, uf, valor, seq, stored_at
FROM rain_readings
WHERE CAST(stored_at AS DATE) - CAST(datahora AS DATE) IN (0, 1)
