-- uses: scored_readings as rain, loaded_tide as tide, scored_hours
SELECT * EXCLUDE (batch, hour_start) FROM scored_hours
