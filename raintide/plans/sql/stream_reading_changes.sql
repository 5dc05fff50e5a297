-- uses: feed_readings
SELECT codestacao, datahora, seq,
  if(lag(seq) OVER reading IS NULL, 'new', 'corrected') AS change_kind,
  lag(valor) OVER reading AS old_valor, valor
FROM (
  SELECT codestacao, datahora, seq, arg_max_null(valor, item_no) AS valor
  FROM feed_readings
  WHERE id_sensor = 10
  GROUP BY ALL
)
WINDOW reading AS (PARTITION BY codestacao, datahora ORDER BY seq)
QUALIFY change_kind = 'new' OR valor IS DISTINCT FROM old_valor
