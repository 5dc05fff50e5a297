-- uses: scored_readings as rain, hourly_index
SELECT data, hora_ref, nomeestacao, chuva_10min, chuva_2h, vp FROM hourly_index
