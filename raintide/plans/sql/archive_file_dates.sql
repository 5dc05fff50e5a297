-- uses: dated_files
SELECT file_name, file_date FROM dated_files
