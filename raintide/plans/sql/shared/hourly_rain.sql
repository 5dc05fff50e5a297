-- uses: measured_rain
SELECT codestacao, date_trunc('hour', datahora) AS hour_start, sum(mm) AS mm, count(*) AS n
FROM measured_rain
GROUP BY ALL
