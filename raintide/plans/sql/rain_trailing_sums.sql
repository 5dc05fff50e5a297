-- uses: named_readings as rain, trailing_sums
SELECT codestacao, r.datahora, nome, valor, CAST(short_sum AS DOUBLE) AS chuva_10min,
  CAST(long_sum AS DOUBLE) AS chuva_2h
FROM current_readings r JOIN trailing_sums s ON nome = nomeestacao AND r.datahora = s.datahora
