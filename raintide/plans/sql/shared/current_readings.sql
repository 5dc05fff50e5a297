SELECT *, CAST(valor AS DECIMAL(24, 10)) AS mm, CAST(datahora AS DATE) AS local_date
FROM rain_readings
QUALIFY seq = max(seq) OVER (PARTITION BY codestacao, datahora)
