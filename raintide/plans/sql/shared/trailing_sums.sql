-- Needs rain(batch, nome, datahora, valor); batches are kept apart.
SELECT DISTINCT batch, nome AS nomeestacao, datahora,
  sum(mm) OVER (day RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS short_sum,
  sum(mm) OVER (day RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW) AS long_sum
FROM (SELECT *, CAST(valor AS DECIMAL(24, 10)) AS mm FROM rain)
WINDOW day AS (PARTITION BY batch, nome, CAST(datahora AS DATE) ORDER BY epoch_us(datahora))
