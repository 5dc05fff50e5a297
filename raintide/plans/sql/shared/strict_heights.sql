-- uses: tide_cells
SELECT file_name, line_no, datahora, am
FROM tide_cells
WHERE strict
QUALIFY bool_and(fits AND datahora IS NOT NULL AND (height IS NULL OR am IS NOT NULL))
  OVER (PARTITION BY file_name)
