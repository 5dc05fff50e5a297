SELECT row_number() OVER (ORDER BY data DESC, hora_ref DESC, nomeestacao) AS row_no, *
FROM risk_history
