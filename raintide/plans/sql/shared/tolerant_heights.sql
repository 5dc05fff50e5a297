-- uses: tide_cells
SELECT file_name, line_no, datahora, am
FROM tide_cells
WHERE NOT strict
QUALIFY bool_and(fits) OVER (PARTITION BY file_name) AND datahora IS NOT NULL
