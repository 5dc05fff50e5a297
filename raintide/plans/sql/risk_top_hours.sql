SELECT CAST(row_number() OVER worst_first AS INT) AS rank_no, *
FROM risk_history
WHERE nivel_risco_valor IS NOT NULL
WINDOW worst_first AS (
  PARTITION BY nomeestacao ORDER BY nivel_risco_valor DESC, data DESC, hora_ref DESC)
QUALIFY rank_no <= 10
