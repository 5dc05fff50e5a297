-- uses: drawn_history as drawn, drawn_points
SELECT data, hora_ref, nomeestacao, lang, label FROM drawn_points
