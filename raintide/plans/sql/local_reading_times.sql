-- uses: feed_items
SELECT seq, item_no, raw_time, datahora FROM feed_items WHERE raw_time IS NOT NULL
