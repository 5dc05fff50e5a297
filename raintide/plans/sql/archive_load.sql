-- uses: archived
SELECT * FROM archived
