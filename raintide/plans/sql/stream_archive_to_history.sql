-- uses: scored_files
SELECT * FROM scored_files
