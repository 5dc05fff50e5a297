-- uses: named_readings as rain, trailing_sums
SELECT nomeestacao, datahora, CAST(short_sum AS DOUBLE) AS chuva_10min FROM trailing_sums
