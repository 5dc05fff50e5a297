-- uses: named_readings as rain, trailing_sums
SELECT nomeestacao, datahora, CAST(long_sum AS DOUBLE) AS chuva_2h FROM trailing_sums
