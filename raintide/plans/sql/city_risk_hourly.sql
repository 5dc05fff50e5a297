-- uses: classes
WITH stations AS (
  SELECT DISTINCT ON (nome) nome AS nomeestacao, uf, cidade FROM gauges ORDER BY codestacao
), cities AS (
  SELECT uf, cidade, data, hora_ref, count(*) AS n_stations, count(nivel_risco_valor) AS n_scored,
    count(*) FILTER (nivel_risco_valor > 30) AS n_raised, max(nivel_risco_valor) AS worst_score,
    first(nomeestacao ORDER BY nivel_risco_valor DESC, nomeestacao)
      FILTER (nivel_risco_valor IS NOT NULL) AS worst_station
  FROM risk_history JOIN stations USING (nomeestacao)
  WHERE uf IS NOT NULL AND cidade IS NOT NULL
  GROUP BY ALL
)
SELECT cities.*, label AS city_class
FROM cities LEFT JOIN classes ON worst_score > above AND worst_score <= up_to
