-- uses: initial_store
SELECT * EXCLUDE (local_date) FROM initial_store WHERE local_date IN ('2024-06-15', '2024-06-16')
