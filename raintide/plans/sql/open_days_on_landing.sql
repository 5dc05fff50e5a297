SELECT seq, landed_at, CAST(landed_at - INTERVAL 3 HOUR AS DATE) AS today, today - 1 AS yesterday
FROM feed_payloads
