-- uses: tide_cells
SELECT file_name, line_no, height, am FROM tide_cells WHERE NOT strict
