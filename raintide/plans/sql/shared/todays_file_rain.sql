-- uses: todays_lines, scored_names
SELECT '' AS batch, nome, datahora, valor FROM todays_lines SEMI JOIN scored_names USING (nome)
