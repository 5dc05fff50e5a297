SELECT data, hora_ref, nomeestacao, coalesce(vp * am, 0) AS score FROM risk_history
