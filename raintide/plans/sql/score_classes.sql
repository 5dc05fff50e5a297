-- uses: classes
SELECT data, hora_ref, nomeestacao, label AS score_class
FROM risk_history LEFT JOIN classes ON nivel_risco_valor > above AND nivel_risco_valor <= up_to
