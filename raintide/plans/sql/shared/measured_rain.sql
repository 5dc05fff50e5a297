-- uses: current_readings
SELECT * FROM current_readings WHERE valor >= 0
