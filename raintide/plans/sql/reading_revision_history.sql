WITH marked AS (
  SELECT *, lag(seq) OVER reading IS NULL OR valor IS DISTINCT FROM lag(valor) OVER reading AS opens
  FROM rain_readings
  WINDOW reading AS (PARTITION BY codestacao, datahora ORDER BY seq)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY codestacao, datahora ORDER BY seq) AS nth
  FROM marked
), versions AS (
  SELECT codestacao, datahora, CAST(nth AS INT) AS version_no, valor, count(*) AS n_deliveries,
    arg_min(stored_at, seq) AS valid_from
  FROM numbered
  GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY codestacao, datahora ORDER BY version_no) AS valid_to
FROM versions
QUALIFY count(*) OVER (PARTITION BY codestacao, datahora) > 1
