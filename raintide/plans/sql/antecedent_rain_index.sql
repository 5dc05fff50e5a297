-- uses: daily_rain
WITH calendar AS (
  SELECT codestacao,
    CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS today
  FROM daily_rain
  GROUP BY codestacao
)
SELECT codestacao, today AS local_date,
  CAST(sum(mm) FILTER (d.local_date = today) AS DOUBLE) AS rain_mm,
  sum(CAST(mm AS DOUBLE) * pow(0.9, today - d.local_date)) AS wetness
FROM calendar JOIN daily_rain d USING (codestacao)
WHERE d.local_date <= today
GROUP BY 1, 2
