-- uses: initial_store
SELECT * FROM initial_store
