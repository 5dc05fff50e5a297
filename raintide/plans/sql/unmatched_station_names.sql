SELECT nome, count(*) AS n_rows, count(DISTINCT codestacao) AS n_gauges,
  min(datahora) AS first_at, max(datahora) AS last_at,
  (
    SELECT min(g.nome) FROM gauges g
    WHERE trim(lower(strip_accents(g.nome)), ' ') = trim(lower(strip_accents(r.nome)), ' ')
  ) AS suggested_nome
FROM rain_readings r ANTI JOIN gauges USING (nome)
WHERE nome IS NOT NULL
GROUP BY nome
