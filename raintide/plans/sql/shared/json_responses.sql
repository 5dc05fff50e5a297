SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN CAST(body AS JSON) END AS document
FROM feed_payloads
