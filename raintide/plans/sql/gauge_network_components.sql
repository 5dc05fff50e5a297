-- uses: gauge_distances
WITH RECURSIVE reach(codestacao, origin) AS (
  SELECT codestacao, codestacao FROM gauges
  UNION
  SELECT neighbour, origin FROM reach JOIN gauge_distances USING (codestacao)
  WHERE km <= 5 AND origin < neighbour
)
SELECT codestacao, area_id, count(*) OVER area AS n_gauges,
  count(*) FILTER (scored) OVER area AS n_scored
FROM (SELECT codestacao, min(origin) AS area_id FROM reach GROUP BY ALL)
JOIN gauges USING (codestacao)
WINDOW area AS (PARTITION BY area_id)
