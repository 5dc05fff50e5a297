-- uses: current_readings
WITH points AS (
  SELECT epoch_us(datahora) AS t, arg_max(am, tide_order) AS height
  FROM tide_hours
  WHERE am IS NOT NULL
  GROUP BY ALL
), indexed AS (
  SELECT codestacao, datahora, epoch_us(datahora) AS t, CAST(
    6 * sum(mm) OVER (gauge RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
      + sum(mm) OVER (gauge RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW) AS DOUBLE) AS vp
  FROM current_readings
  WHERE valor IS NOT NULL
  WINDOW gauge AS (PARTITION BY codestacao ORDER BY epoch_us(datahora))
)
SELECT codestacao, datahora, vp,
  CASE
    WHEN p.t = r.t THEN p.height
    WHEN n.t - p.t <= 10800000000 THEN p.height + (n.height - p.height) * (r.t - p.t) / (n.t - p.t)
  END AS am,
  vp * am AS score
FROM indexed r
ASOF LEFT JOIN points p ON r.t >= p.t
ASOF LEFT JOIN points n ON r.t < n.t
