-- uses: daily_rain, gauge_distances
WITH around AS (
  SELECT d.codestacao, d.local_date, d.mm, count(*) AS n, list(o.mm ORDER BY o.mm) AS ranked
  FROM daily_rain d
  JOIN gauge_distances g ON g.codestacao = d.codestacao AND km <= 10
  JOIN daily_rain o ON o.codestacao = neighbour AND o.local_date = d.local_date
  GROUP BY ALL
  HAVING count(*) >= 3
)
SELECT codestacao, local_date, CAST(mm AS DOUBLE) AS total_mm, n AS n_neighbours,
  CAST(middle_two AS DOUBLE) / 2 AS median_mm,
  CASE
    WHEN middle_two >= 20 AND middle_two > 20 * mm THEN 'too_dry'
    WHEN mm >= 10 AND mm > 5 * middle_two THEN 'too_wet'
    ELSE 'ok'
  END AS verdict
FROM (SELECT *, ranked[(n + 1) // 2] + ranked[n // 2 + 1] AS middle_two FROM around)
