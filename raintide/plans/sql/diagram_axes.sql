-- uses: drawn_history as drawn, drawn_points
SELECT DISTINCT data, nomeestacao, lim_x, lim_y FROM drawn_points
