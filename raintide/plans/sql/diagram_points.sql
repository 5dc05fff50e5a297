-- uses: drawn_history as drawn, drawn_points
SELECT * FROM drawn_points
