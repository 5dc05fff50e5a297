-- uses: timed_history
SELECT a.nomeestacao, a.classificacao_risco AS from_class, b.classificacao_risco AS to_class,
  count(*) AS n_transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY a.nomeestacao, a.classificacao_risco) AS share
FROM timed_history a
JOIN timed_history b
  ON a.nomeestacao = b.nomeestacao AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
WHERE a.classificacao_risco IS NOT NULL AND b.classificacao_risco IS NOT NULL
GROUP BY 1, 2, 3
