-- uses: scored_readings
SELECT * FROM scored_readings
WHERE CAST(datahora AS DATE) = (SELECT CAST(max(stored_at) AS DATE) FROM rain_readings)
