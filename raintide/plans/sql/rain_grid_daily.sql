-- uses: daily_rain
-- Looks ten steps east and west, which is enough below 75 degrees of latitude.
WITH nearby AS (
  SELECT *,
    (CAST(round(longitude * 20) + unnest(range(-10, 11)) AS INT) + 10800) % 7200 - 3600 AS lon_step
  FROM (SELECT *, CAST(round(latitude * 20) + unnest(range(-3, 4)) AS INT) AS lat_step FROM gauges)
), measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(lat_step / 20 - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(lat_step / 20))
      * pow(sin(radians(lon_step / 20 - longitude) / 2), 2))) AS km,
    1 / pow(greatest(km, 0.1), 2) AS weight
  FROM nearby
)
SELECT local_date, lat_step, lon_step, count(*) AS n_gauges,
  sum(weight * mm) / sum(weight) AS rain_mm
FROM measured JOIN daily_rain USING (codestacao)
WHERE km <= 10
GROUP BY ALL
