-- uses: archived, tolerant_heights
SELECT file_name, line_no, datahora, nome AS nomeestacao, valor FROM archived
UNION ALL BY NAME
SELECT * FROM tolerant_heights
