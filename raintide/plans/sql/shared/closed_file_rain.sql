-- uses: rain_lines, file_verdicts, scored_names
SELECT file_name AS batch, nome, datahora, valor
FROM rain_lines SEMI JOIN scored_names USING (nome)
WHERE file_name IN (SELECT file_name FROM file_verdicts WHERE verdict = 'ok')
  AND file_date <> DATE '2024-06-16' AND CAST(datahora AS DATE) = file_date
