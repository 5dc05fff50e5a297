-- uses: current_readings
SELECT codestacao, datahora, local_date, cidade, id_sensor, latitude, longitude, nome,
  sensor_offset, qualificacao, uf, valor
FROM current_readings
