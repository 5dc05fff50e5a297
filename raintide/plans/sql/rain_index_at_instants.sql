-- uses: named_readings as rain, trailing_sums
SELECT nomeestacao, datahora, CAST(6 * short_sum + long_sum AS DOUBLE) AS vp FROM trailing_sums
