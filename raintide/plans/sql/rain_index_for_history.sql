-- uses: flood_risk
SELECT data, hora_ref, nomeestacao, vp FROM flood_risk
