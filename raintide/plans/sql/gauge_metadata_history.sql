-- uses: current_readings
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY codestacao ORDER BY datahora) - row_number() OVER (
    PARTITION BY codestacao, nome, latitude, longitude ORDER BY datahora) AS run
  FROM current_readings
  WHERE nome IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT codestacao, CAST(row_number() OVER gauge AS INT) AS period_no, nome, latitude, longitude,
  min(datahora) AS valid_from, lead(min(datahora)) OVER gauge AS valid_to, count(*) AS n_readings
FROM runs
GROUP BY codestacao, nome, latitude, longitude, run
WINDOW gauge AS (PARTITION BY codestacao ORDER BY min(datahora))
