-- uses: all_and_sound_rain as rain, loaded_tide as tide, scored_hours
SELECT a.* EXCLUDE (batch, hour_start), s.vp AS sound_vp, s.classificacao_risco AS sound_class
FROM (FROM scored_hours WHERE batch = '') a
LEFT JOIN (FROM scored_hours WHERE batch = 'sound') s USING (nomeestacao, hour_start)
WHERE a.nivel_risco_valor > 50 AND coalesce(s.nivel_risco_valor, 0) <= 50
