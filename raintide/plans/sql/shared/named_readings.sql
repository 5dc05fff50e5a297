-- uses: current_readings
SELECT '' AS batch, nome, datahora, valor FROM current_readings WHERE nome IS NOT NULL
