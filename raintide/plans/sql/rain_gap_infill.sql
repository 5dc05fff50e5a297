-- uses: daily_rain, gauge_distances
WITH RECURSIVE filled(codestacao, local_date, rain_mm, fill_round)
USING KEY (codestacao, local_date) AS (
  SELECT codestacao, local_date, CAST(mm AS DOUBLE), 0 FROM daily_rain
  UNION ALL
  SELECT neighbour, f.local_date, avg(f.rain_mm), max(f.fill_round) + 1
  FROM recurring.filled f
  JOIN gauge_distances g ON g.codestacao = f.codestacao AND km <= 5
  ANTI JOIN recurring.filled done ON done.codestacao = neighbour AND done.local_date = f.local_date
  GROUP BY 1, 2
)
SELECT codestacao, local_date, rain_mm, fill_round
FROM (
  SELECT codestacao, unnest((SELECT list(DISTINCT local_date) FROM daily_rain)) AS local_date
  FROM gauges
)
LEFT JOIN filled USING (codestacao, local_date)
