-- uses: flood_risk
SELECT * FROM flood_risk
