-- uses: daily_rain
WITH placed AS (
  SELECT codestacao, mm, CAST(date_trunc('month', local_date) AS DATE) AS month_start,
    coalesce(uf, '?') AS state, coalesce(cidade, '?') AS city,
    unnest(['city', 'state', 'all']) AS grain
  FROM daily_rain LEFT JOIN gauges USING (codestacao)
)
SELECT month_start, grain, if(grain = 'all', '*', state) AS uf,
  if(grain = 'city', city, '*') AS cidade, count(DISTINCT codestacao) AS n_gauges,
  count(*) AS n_gauge_days, count(*) FILTER (mm >= 50) AS n_heavy_days,
  CAST(avg(mm) AS DOUBLE) AS mean_daily_mm, CAST(max(mm) AS DOUBLE) AS max_daily_mm
FROM placed
GROUP BY ALL
