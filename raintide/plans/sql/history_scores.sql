SELECT data, hora_ref, nomeestacao, round_even(vp * am * 100, 0) / 100 AS score FROM risk_history
