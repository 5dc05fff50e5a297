-- uses: classes
WITH peaks AS (
  SELECT DISTINCT ON (nomeestacao, data) nomeestacao, data, nivel_risco_valor AS peak_score,
    hora_ref AS peak_hour, vp AS peak_vp, am AS peak_am
  FROM risk_history
  WHERE nivel_risco_valor IS NOT NULL
  ORDER BY nivel_risco_valor DESC, hora_ref
), counts AS (
  SELECT nomeestacao, data, count(*) FILTER (rank = 1) AS hours_baixo,
    count(*) FILTER (rank = 2) AS hours_moderado, count(*) FILTER (rank = 3) AS hours_moderado_alto,
    count(*) FILTER (rank = 4) AS hours_alto, count(*) FILTER (rank IS NULL) AS hours_unknown
  FROM risk_history LEFT JOIN classes ON label = classificacao_risco
  GROUP BY ALL
)
SELECT * FROM counts LEFT JOIN peaks USING (nomeestacao, data)
