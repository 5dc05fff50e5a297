-- uses: drawn_history as drawn, drawn_points
SELECT DISTINCT data, nomeestacao, step, vp, am FROM drawn_points
