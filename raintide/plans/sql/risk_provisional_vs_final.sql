-- uses: replayed_rain as rain, loaded_tide as tide, scored_hours
SELECT f.data, f.hora_ref, nomeestacao, e.vp AS early_vp, e.classificacao_risco AS early_class,
  f.vp AS final_vp, f.classificacao_risco AS final_class,
  CASE
    WHEN e.nivel_risco_valor > 50 AND f.nivel_risco_valor > 50 THEN 'confirmed'
    WHEN f.nivel_risco_valor > 50 THEN 'missed'
    WHEN e.nivel_risco_valor > 50 THEN 'withdrawn'
    ELSE 'quiet'
  END AS outcome
FROM (FROM scored_hours WHERE batch = '') f
LEFT JOIN (FROM scored_hours WHERE batch = CAST(hour_start AS VARCHAR)) e
  USING (nomeestacao, hour_start)
