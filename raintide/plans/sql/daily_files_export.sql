-- uses: current_readings
SELECT local_date, count(*) AS n_rows, count(DISTINCT codestacao) AS n_gauges,
  count(DISTINCT nullif(nome, '')) AS n_names, count(*) - count(valor) AS n_missing,
  CAST(sum(mm) AS DOUBLE) AS total_mm
FROM current_readings
GROUP BY ALL
