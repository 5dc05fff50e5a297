-- uses: drawn_history as drawn, drawn_points
SELECT DISTINCT data, hora_ref, nomeestacao, colour FROM drawn_points
