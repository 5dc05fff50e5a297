-- uses: file_hours
WITH judged AS (
  SELECT h.file_name, h.hour_start,
    CASE
      WHEN h.am > p.am AND h.am >= n.am THEN 'high'
      WHEN h.am < p.am AND h.am <= n.am THEN 'low'
    END AS kind,
    h.am
  FROM file_hours h
  JOIN file_hours p ON p.file_name = h.file_name AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
  JOIN file_hours n ON n.file_name = h.file_name AND n.hour_start = h.hour_start + INTERVAL 1 HOUR
)
SELECT *, if(kind <> lag(kind) OVER file, abs(am - lag(am) OVER file), NULL) AS range_m
FROM judged
WHERE kind IS NOT NULL
WINDOW file AS (PARTITION BY file_name ORDER BY hour_start)
