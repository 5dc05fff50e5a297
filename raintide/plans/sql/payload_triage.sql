-- uses: triaged
SELECT * FROM triaged
