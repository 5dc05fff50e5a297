-- uses: daily_rain
-- Solves the likelihood equation for the scale by bisection.
WITH RECURSIVE maxima AS MATERIALIZED (
  SELECT uf, cidade, CAST(max(mm) AS DOUBLE) AS mm,
    CAST(max(mm) - min(max(mm)) OVER (PARTITION BY uf, cidade) AS DOUBLE) AS excess
  FROM daily_rain JOIN gauges USING (codestacao)
  WHERE uf IS NOT NULL AND cidade IS NOT NULL
  GROUP BY uf, cidade, codestacao, date_trunc('week', local_date)
), search(uf, cidade, step, scale, width) AS (
  SELECT uf, cidade, 0, avg(excess) / 2, avg(excess) / 4
  FROM maxima
  GROUP BY uf, cidade
  HAVING count(*) >= 10 AND max(excess) > 0
  UNION ALL
  SELECT uf, cidade, step + 1,
    scale - width * sign(
      scale - avg(excess) + sum(excess * exp(-excess / scale)) / sum(exp(-excess / scale))),
    width / 2
  FROM search JOIN maxima USING (uf, cidade)
  WHERE step < 50
  GROUP BY uf, cidade, step, scale, width
)
SELECT uf, cidade, count(*) AS n_maxima,
  min(mm) - scale * ln(avg(exp(-excess / scale))) AS location_mm, scale AS scale_mm,
  location_mm - scale * ln(-ln(51 / 52)) AS yearly_level_mm
FROM search JOIN maxima USING (uf, cidade)
WHERE step = 50
GROUP BY uf, cidade, scale
