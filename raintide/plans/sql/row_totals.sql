-- uses: current_readings
SELECT 'readings' AS counted, local_date, count(*) AS n_rows FROM current_readings GROUP BY ALL
UNION ALL
SELECT 'history', NULL, count(*) FROM risk_history
