-- uses: todays_file_rain as rain, draft_tide as tide, live_hours
SELECT * FROM live_hours
