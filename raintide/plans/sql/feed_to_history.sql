-- uses: closed_store_rain as rain, loaded_tide as tide, scored_hours
SELECT * EXCLUDE (batch, hour_start) FROM scored_hours
UNION ALL
SELECT * FROM risk_history ANTI JOIN scored_hours USING (data, hora_ref, nomeestacao)
