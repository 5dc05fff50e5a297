-- uses: feed_items
SELECT * EXCLUDE (datahora, age) FROM feed_items WHERE codestacao IS NOT NULL
