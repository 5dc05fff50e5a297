-- uses: dated_files
SELECT file_name, file_date FROM dated_files WHERE is_daily AND file_date <> DATE '2024-06-16'
