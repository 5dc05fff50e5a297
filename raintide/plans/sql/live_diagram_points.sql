-- uses: todays_file_rain as rain, draft_tide as tide, live_hours as drawn, drawn_points
SELECT * FROM drawn_points
