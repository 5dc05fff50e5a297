-- uses: flood_risk
SELECT h.data, h.hora_ref, h.nomeestacao, h.nivel_risco_valor, h.classificacao_risco,
  p.classificacao_risco AS previous_class
FROM scored_hours h
JOIN classes now ON now.label = h.classificacao_risco
LEFT JOIN scored_hours p
  ON p.nomeestacao = h.nomeestacao AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
LEFT JOIN classes was ON was.label = p.classificacao_risco
WHERE now.rank >= 3 AND now.rank > coalesce(was.rank, 0)
