-- uses: flood_risk
WITH compared AS (
  SELECT data, nomeestacao,
    CASE
      WHEN s.hora_ref IS NULL THEN 'added'
      WHEN n.hora_ref IS NULL THEN 'kept'
      WHEN s.nivel_risco_valor IS NOT NULL AND n.nivel_risco_valor IS NULL THEN 'nulled'
      WHEN s.classificacao_risco IS DISTINCT FROM n.classificacao_risco THEN 'reclassed'
      WHEN s.nivel_risco_valor IS DISTINCT FROM n.nivel_risco_valor THEN 'rescored'
      ELSE 'same'
    END AS kind
  FROM risk_history s FULL JOIN flood_risk n USING (data, hora_ref, nomeestacao)
)
SELECT data, nomeestacao, count(*) FILTER (kind = 'added') AS n_added,
  count(*) FILTER (kind = 'kept') AS n_kept, count(*) FILTER (kind = 'nulled') AS n_nulled,
  count(*) FILTER (kind = 'reclassed') AS n_reclassed,
  count(*) FILTER (kind = 'rescored') AS n_rescored, count(*) FILTER (kind = 'same') AS n_same
FROM compared
GROUP BY ALL
