WITH cells AS (
  SELECT CAST(floor(vp / 10) AS BIGINT) AS vp_bin, CAST(floor(am * 4) AS BIGINT) AS am_bin,
    count(*) AS n_hours, count(DISTINCT nomeestacao) AS n_stations
  FROM risk_history
  WHERE vp IS NOT NULL AND am IS NOT NULL
  GROUP BY ALL
)
SELECT c.*, CAST(sum(o.n_hours) AS BIGINT) AS n_at_least,
  sum(o.n_hours) / (SELECT sum(n_hours) FROM cells) AS exceedance
FROM cells c JOIN cells o ON o.vp_bin >= c.vp_bin AND o.am_bin >= c.am_bin
GROUP BY 1, 2, 3, 4
