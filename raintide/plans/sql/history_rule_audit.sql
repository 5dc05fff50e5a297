-- uses: classes
SELECT data, hora_ref, nomeestacao, nivel_risco_valor, classificacao_risco, expected_score,
  label AS expected_class,
  coalesce(abs(nivel_risco_valor - expected_score) > 0.001,
    (nivel_risco_valor IS NULL) <> (expected_score IS NULL)) AS bad_score,
  classificacao_risco IS DISTINCT FROM label AS bad_class
FROM (SELECT *, round_even(vp * am * 100, 0) / 100 AS expected_score FROM risk_history)
LEFT JOIN classes ON expected_score > above AND expected_score <= up_to
WHERE bad_score OR bad_class
