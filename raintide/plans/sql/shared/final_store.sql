-- uses: accepted_feed, initial_store
SELECT * EXCLUDE (seq) FROM accepted_feed
UNION ALL
SELECT * FROM initial_store ANTI JOIN accepted_feed USING (codestacao, datahora)
