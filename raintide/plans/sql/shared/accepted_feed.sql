-- uses: scoped_feed
SELECT codestacao, datahora, CAST(datahora AS DATE) AS local_date, seq, cidade, id_sensor,
  latitude, longitude, nome, sensor_offset, qualificacao, uf, valor
FROM scoped_feed
WHERE age IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY codestacao, datahora ORDER BY seq DESC, item_no DESC) = 1
