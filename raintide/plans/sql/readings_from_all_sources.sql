-- uses: feed_readings, archived
SELECT 'log' AS source, seq, NULL AS file_name, codestacao, datahora, valor FROM rain_readings
UNION ALL
SELECT 'feed', seq, NULL, codestacao, datahora, valor FROM feed_readings
UNION ALL
SELECT 'archive', NULL, file_name, codestacao, datahora, valor FROM archived
