-- uses: flagged_readings
SELECT * EXCLUDE (nome) FROM flagged_readings WHERE flag IS NOT NULL
