-- uses: classes
WITH scenarios AS (
  SELECT nomeestacao, rise_cm, round_even(vp * am * 100, 0) / 100 AS score_now,
    round_even(vp * (am + rise_cm / 100) * 100, 0) / 100 AS score
  FROM (SELECT *, unnest([0, 25, 50, 100]) AS rise_cm FROM risk_history)
)
SELECT nomeestacao, rise_cm, count(*) FILTER (c.rank = 1) AS hours_baixo,
  count(*) FILTER (c.rank = 2) AS hours_moderado,
  count(*) FILTER (c.rank = 3) AS hours_moderado_alto, count(*) FILTER (c.rank = 4) AS hours_alto,
  count(*) FILTER (c.rank > n.rank) AS hours_worse
FROM scenarios
JOIN classes c ON score > c.above AND score <= c.up_to
JOIN classes n ON score_now > n.above AND score_now <= n.up_to
GROUP BY ALL
