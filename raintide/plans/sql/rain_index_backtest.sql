-- uses: scored_readings, loaded_tide as tide, hourly_tide
WITH formulas AS (
  SELECT *, unnest([0, 3, 6, 12]) AS short_weight FROM (SELECT unnest([1, 2, 3, 6]) AS long_hours)
), sums AS (
  SELECT long_hours, nome, datahora,
    sum(mm) OVER (day RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS short_sum,
    sum(mm) OVER (day RANGE BETWEEN long_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW) AS long_sum
  FROM (
    SELECT *, CAST(valor AS DECIMAL(24, 10)) AS mm, unnest([1, 2, 3, 6]) AS long_hours
    FROM scored_readings
  )
  WINDOW day AS (PARTITION BY long_hours, nome, CAST(datahora AS DATE) ORDER BY epoch_us(datahora))
), hours AS (
  SELECT long_hours, nome, date_trunc('hour', datahora) AS hour_start,
    arg_max(short_sum, datahora) AS short_sum, arg_max(long_sum, datahora) AS long_sum
  FROM sums
  GROUP BY ALL
), cases AS (
  SELECT long_hours, short_weight,
    round_even(CAST(short_weight * short_sum + long_sum AS DOUBLE) * am * 100, 0) + 0 AS score,
    EXISTS (
      FROM flood_reports WHERE nomeestacao = nome AND date_trunc('hour', reported_at) = hour_start
    ) AS flooded
  FROM hours JOIN formulas USING (long_hours) JOIN hourly_tide USING (hour_start)
), ranked AS (
  SELECT *, avg(CAST(flooded AS INT)) OVER (formula ORDER BY score DESC) AS share,
    (rank() OVER (formula ORDER BY score) + count(*) OVER (formula ORDER BY score)) / 2 AS mid_rank
  FROM cases
  WHERE score IS NOT NULL
  WINDOW formula AS (PARTITION BY long_hours, short_weight)
)
SELECT long_hours, short_weight, count(score) AS n_cases, count(*) FILTER (flooded) AS n_flooded,
  (avg(mid_rank) FILTER (flooded) - (n_flooded + 1) / 2) / nullif(n_cases - n_flooded, 0) AS auc,
  avg(share) FILTER (flooded) AS avg_precision
FROM formulas LEFT JOIN ranked USING (long_hours, short_weight)
GROUP BY long_hours, short_weight
