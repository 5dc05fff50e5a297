-- uses: final_store, scored_names
SELECT '' AS batch, nome, date_trunc('second', datahora) AS datahora, valor
FROM final_store SEMI JOIN scored_names USING (nome)
