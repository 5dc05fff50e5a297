-- uses: current_readings, scored_names
SELECT nome AS nomeestacao, codestacao, datahora, valor
FROM current_readings SEMI JOIN scored_names USING (nome)
