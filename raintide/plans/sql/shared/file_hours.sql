-- uses: tolerant_heights
SELECT file_name, date_trunc('hour', datahora) AS hour_start, arg_max_null(am, line_no) AS am
FROM tolerant_heights
GROUP BY ALL
