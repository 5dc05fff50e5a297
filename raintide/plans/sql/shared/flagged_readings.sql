-- uses: current_readings
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY codestacao ORDER BY datahora)
    - row_number() OVER (PARTITION BY codestacao, valor ORDER BY datahora) AS run
  FROM current_readings
)
SELECT codestacao, datahora, nome, valor, qualificacao,
  CASE
    WHEN valor IS NULL THEN 'missing'
    WHEN valor < 0 THEN 'negative'
    WHEN valor > 40 THEN 'spike'
    WHEN valor >= 1 AND count(*) OVER (PARTITION BY codestacao, valor, run) >= 6 THEN 'stuck'
  END AS flag
FROM runs
