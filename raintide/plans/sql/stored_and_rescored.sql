-- uses: flood_risk
SELECT *, false AS is_new FROM risk_history
UNION ALL
SELECT *, true FROM flood_risk
