-- uses: named_readings as rain, hourly_index
SELECT data, hora_ref, nomeestacao, chuva_10min, chuva_2h
FROM hourly_index SEMI JOIN reported_hours USING (nomeestacao, hour_start)
