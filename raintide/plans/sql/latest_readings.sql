-- uses: initial_store
SELECT * EXCLUDE (local_date) FROM initial_store
