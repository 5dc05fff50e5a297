-- uses: archived
SELECT s.file_name, s.line_no, s.codestacao, s.datahora, s.valor,
  CASE
    WHEN count(f.line_no) = 0 THEN 'lost'
    WHEN bool_or(f.valor IS NOT DISTINCT FROM s.valor) THEN 'duplicate'
    ELSE 'differs'
  END AS status
FROM archived s
LEFT JOIN (FROM archived WHERE CAST(datahora AS DATE) = file_date) f USING (codestacao, datahora)
WHERE CAST(s.datahora AS DATE) <> s.file_date
GROUP BY ALL
