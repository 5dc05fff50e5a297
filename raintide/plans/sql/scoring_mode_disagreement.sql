-- uses: classes
SELECT data, hora_ref, nomeestacao, history_score, h.label AS history_class, live_score,
  l.label AS live_class,
  CASE WHEN vp IS NULL THEN 'no_rain' WHEN am IS NULL THEN 'no_tide' ELSE 'rounding' END AS cause
FROM (
  SELECT *, round_even(vp * am * 100, 0) / 100 AS history_score, coalesce(vp * am, 0) AS live_score
  FROM risk_history
)
LEFT JOIN classes h ON history_score > h.above AND history_score <= h.up_to
JOIN classes l ON live_score > l.above AND live_score <= l.up_to
WHERE h.label IS DISTINCT FROM l.label
