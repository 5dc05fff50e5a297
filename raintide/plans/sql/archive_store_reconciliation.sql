-- uses: archived, current_readings
WITH filed AS (
  SELECT *, CAST(valor AS DECIMAL(24, 10)) AS mm
  FROM archived
  WHERE CAST(datahora AS DATE) = file_date
  QUALIFY row_number() OVER (
    PARTITION BY codestacao, datahora ORDER BY file_name DESC, line_no DESC) = 1
), logged AS (
  SELECT * FROM current_readings WHERE local_date IN (SELECT file_date FROM filed)
)
SELECT codestacao, CAST(datahora AS DATE) AS local_date,
  count(*) FILTER (seq IS NULL) AS n_archive_only, count(*) FILTER (line_no IS NULL) AS n_log_only,
  count(seq) FILTER (line_no > 0 AND f.valor IS NOT DISTINCT FROM l.valor) AS n_equal,
  count(seq) FILTER (line_no > 0 AND f.valor IS DISTINCT FROM l.valor) AS n_different,
  CAST(sum(f.mm) AS DOUBLE) AS archive_mm, CAST(sum(l.mm) AS DOUBLE) AS log_mm
FROM filed f FULL JOIN logged l USING (codestacao, datahora)
GROUP BY 1, 2
