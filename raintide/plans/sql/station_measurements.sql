-- uses: current_readings
SELECT nome AS nomeestacao, codestacao, datahora, valor FROM current_readings
