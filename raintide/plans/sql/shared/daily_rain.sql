-- uses: measured_rain
SELECT codestacao, local_date, sum(mm) AS mm FROM measured_rain GROUP BY ALL
