-- uses: todays_lines
SELECT * FROM todays_lines
