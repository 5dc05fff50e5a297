-- uses: drawn_history as drawn, drawn_points
SELECT DISTINCT data, nomeestacao, lang, title FROM drawn_points
