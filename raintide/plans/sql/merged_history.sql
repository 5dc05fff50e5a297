-- uses: flood_risk
SELECT * FROM flood_risk
UNION ALL
SELECT * FROM risk_history ANTI JOIN flood_risk USING (data, hora_ref, nomeestacao)
