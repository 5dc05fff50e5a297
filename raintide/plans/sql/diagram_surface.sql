WITH axes AS (
  SELECT data, nomeestacao, CAST(ceil(greatest(110, 1.2 * max(vp))) AS INT) AS width
  FROM risk_history
  WHERE data = (SELECT max(data) FROM risk_history)
  GROUP BY ALL
)
SELECT data, nomeestacao, CAST(x AS INT) AS x, CAST(y_step AS INT) AS y_step,
  y_step * 5 / 99 AS y, x * y AS z, least(z, 100) AS shade
FROM (SELECT *, unnest(range(100)) AS y_step FROM (SELECT *, unnest(range(width)) AS x FROM axes))
