SELECT codestacao, count(*) AS approx_rows, (SELECT count(*) FROM rain_readings) AS total_rows
FROM rain_readings
GROUP BY codestacao
HAVING count(*) * 100 >= (SELECT count(*) FROM rain_readings)
