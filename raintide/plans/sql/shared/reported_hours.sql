-- uses: trailing_sums
SELECT batch, nomeestacao, date_trunc('hour', datahora) AS hour_start,
  arg_max(short_sum, datahora) AS short_sum, arg_max(long_sum, datahora) AS long_sum
FROM trailing_sums
GROUP BY ALL
