-- uses: archived, file_verdicts
SELECT *, 'ok' AS verdict
FROM archived SEMI JOIN (FROM file_verdicts WHERE verdict = 'ok') USING (file_name)
UNION ALL BY NAME
SELECT file_name, file_date, verdict FROM file_verdicts WHERE verdict IN ('bad_header', 'bad_row')
