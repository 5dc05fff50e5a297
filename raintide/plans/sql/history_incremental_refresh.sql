-- uses: flood_risk
WITH touched AS (
  SELECT nome AS nomeestacao, CAST(local_date AS VARCHAR) AS data
  FROM current_readings
  WHERE stored_at >= TIMESTAMP '2024-06-13 00:00:00' AND local_date <> DATE '2024-06-16'
), fresh AS (
  SELECT * FROM flood_risk SEMI JOIN touched USING (nomeestacao, data)
)
SELECT *, true AS rescored FROM fresh
UNION ALL
SELECT *, false FROM risk_history ANTI JOIN fresh USING (data, hora_ref, nomeestacao)
