-- uses: final_store, scored_names
SELECT '' AS batch, nome, datahora, valor
FROM final_store SEMI JOIN scored_names USING (nome)
WHERE local_date IS DISTINCT FROM
  (SELECT CAST(max(landed_at) - INTERVAL 3 HOUR AS DATE) FROM feed_payloads)
