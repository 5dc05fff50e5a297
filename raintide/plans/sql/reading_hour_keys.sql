-- uses: current_readings
SELECT codestacao, datahora, strftime(datahora, '%Y-%m-%d') AS data,
  strftime(datahora, '%H:00:00') AS hora_ref
FROM current_readings
