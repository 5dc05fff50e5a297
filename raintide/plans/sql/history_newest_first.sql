SELECT row_number() OVER (ORDER BY data DESC, hora_ref DESC, nomeestacao) AS position, *
FROM risk_history
ORDER BY 1
