-- uses: final_store
SELECT * FROM final_store
