-- uses: transitions
WITH RECURSIVE walk(nomeestacao, origin, hours_ahead, class, chance) AS (
  SELECT nomeestacao, from_class, 1, to_class, share FROM transitions WHERE from_class <> 'Alto'
  UNION ALL
  SELECT w.nomeestacao, origin, hours_ahead + 1, coalesce(to_class, class),
    sum(chance * coalesce(share, 1))
  FROM walk w
  LEFT JOIN (FROM transitions WHERE from_class <> 'Alto') t
    ON t.nomeestacao = w.nomeestacao AND from_class = class
  WHERE hours_ahead < 24
  GROUP BY 1, 2, 3, 4
)
SELECT nomeestacao, origin AS from_class, hours_ahead, sum(if(class = 'Alto', chance, 0)) AS p_alto
FROM walk
GROUP BY ALL
