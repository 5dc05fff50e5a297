-- uses: timed_history, loaded_tide as tide, hourly_tide, classes
SELECT data, hora_ref, nomeestacao, vp, am, score AS nivel_risco_valor,
  label AS classificacao_risco, old_class, label IS DISTINCT FROM old_class AS class_changed
FROM (
  SELECT data, hora_ref, nomeestacao, vp, t.am, round_even(vp * t.am * 100, 0) / 100 AS score,
    classificacao_risco AS old_class
  FROM timed_history LEFT JOIN hourly_tide t USING (hour_start)
)
LEFT JOIN classes ON score > above AND score <= up_to
