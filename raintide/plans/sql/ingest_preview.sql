-- uses: triaged, feed_items, scoped_feed
SELECT CAST(landed_at - INTERVAL 3 HOUR AS DATE) AS landed_date,
  CASE
    WHEN outcome IN ('failed', 'unparseable') THEN outcome
    WHEN i.codestacao IS NULL THEN 'no_reading'
    WHEN i.datahora IS NULL THEN 'invalid_time'
    WHEN s.age IS NULL THEN 'out_of_scope'
    WHEN s.age < 0 THEN 'future'
    WHEN s.age > 1 THEN 'too_old'
    ELSE 'accepted'
  END AS fate,
  count(DISTINCT seq) AS n_responses, count(i.item_no) AS n_items
FROM feed_payloads
JOIN triaged USING (seq)
LEFT JOIN feed_items i USING (seq)
LEFT JOIN scoped_feed s USING (seq, item_no)
GROUP BY 1, 2
