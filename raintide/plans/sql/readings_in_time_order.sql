-- uses: initial_store
SELECT row_number() OVER (ORDER BY nome NULLS FIRST, datahora, codestacao) AS position,
  * EXCLUDE (local_date)
FROM initial_store
ORDER BY 1
