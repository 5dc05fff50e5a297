-- uses: todays_file_rain as rain, draft_tide as tide, live_hours
WITH axes AS (
  SELECT data, nomeestacao, greatest(110, 1.2 * max(vp)) AS lim_x FROM live_hours GROUP BY ALL
), strips AS (
  SELECT *, unnest(range(CAST(ceil(lim_x) AS INT))) AS x FROM axes
)
SELECT data, nomeestacao, CAST(x AS INT) AS x, CAST(y_step AS INT) AS y_step,
  y_step * 5 / 99 AS y, x * y AS z, least(z, 100) AS shade, lim_x,
  'Chuva (mm)' AS x_title, 'Maré (m)' AS y_title
FROM (SELECT *, unnest(range(100)) AS y_step FROM strips)
