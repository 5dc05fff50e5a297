-- uses: feed_readings
SELECT codestacao, count(*) FILTER (age = 0) AS n_today, count(*) FILTER (age = 1) AS n_yesterday,
  count(*) FILTER (age > 1) AS n_too_old, count(*) FILTER (age < 0) AS n_future,
  count(DISTINCT datahora) - count(DISTINCT datahora) FILTER (age IN (0, 1)) AS n_lost
FROM feed_readings
WHERE id_sensor = 10
GROUP BY ALL
