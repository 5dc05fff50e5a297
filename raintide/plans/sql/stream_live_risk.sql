-- uses: latest_day_rain as rain, loaded_tide as tide, live_hours
SELECT * EXCLUDE (chuva_10min, chuva_2h) FROM live_hours
