-- uses: feed_items
SELECT * EXCLUDE (raw_time) FROM feed_items WHERE codestacao IS NOT NULL AND datahora IS NOT NULL
