WITH marked AS (
  SELECT *, coalesce(http_status >= 400, true) AS failed, lead(landed_at) OVER gauge AS next_at,
    count(*) FILTER (http_status < 400) OVER gauge AS successes
  FROM feed_payloads
  WINDOW gauge AS (PARTITION BY codestacao ORDER BY seq)
)
SELECT codestacao, min(seq) AS first_seq, count(*) AS n_failures,
  count(*) - count(http_status) AS n_unanswered, arg_min(landed_at, seq) AS first_at,
  arg_max(landed_at, seq) AS last_at, arg_max_null(next_at, seq) AS recovered_at
FROM marked
WHERE failed
GROUP BY codestacao, successes
HAVING count(*) >= 2
