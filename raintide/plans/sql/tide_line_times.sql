-- uses: tide_cells
SELECT file_name, line_no, raw_time AS time, datahora FROM tide_cells WHERE NOT strict
