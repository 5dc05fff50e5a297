-- uses: loaded_tide as tide, hourly_tide, scored_names
WITH coming AS (
  SELECT strftime(hour_start, '%Y-%m-%d') AS data, strftime(hour_start, '%H:00:00') AS hora_ref, am
  FROM range(TIMESTAMP '2024-06-17', TIMESTAMP '2024-07-17', INTERVAL 1 HOUR) AS hours(hour_start)
  LEFT JOIN hourly_tide USING (hour_start)
), rescored AS (
  SELECT c.*, nomeestacao, round_even(vp * c.am * 100, 0) / 100 AS score
  FROM coming c JOIN risk_history USING (hora_ref)
  WHERE vp IS NOT NULL AND nomeestacao IN (FROM scored_names)
)
SELECT data, hora_ref, nomeestacao, am, if(am > 0, 50 / am, NULL) AS alert_vp,
  count(*) AS n_precedents,
  avg(CAST(score <= 30 AS INT)) AS p_baixo,
  avg(CAST(score > 30 AND score <= 50 AS INT)) AS p_moderado,
  avg(CAST(score > 50 AND score <= 100 AS INT)) AS p_moderado_alto,
  avg(CAST(score > 100 AS INT)) AS p_alto
FROM rescored
GROUP BY data, hora_ref, nomeestacao, am
