-- uses: archived
SELECT * FROM archived WHERE CAST(datahora AS DATE) = file_date
