-- uses: scored_readings, flagged_readings
SELECT * FROM scored_readings
UNION ALL
SELECT 'sound', nome, datahora, if(flag IN ('spike', 'stuck'), NULL, valor) FROM flagged_readings
