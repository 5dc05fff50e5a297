-- uses: scored_files
SELECT * EXCLUDE (file_name) FROM scored_files
UNION ALL
SELECT * FROM risk_history ANTI JOIN scored_files USING (data, hora_ref, nomeestacao)
