-- uses: json_responses
SELECT seq, CAST(item_no AS INT) AS item_no, item ->> '$.codestacao' AS codestacao,
  item ->> '$.datahora' AS raw_time,
  CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
    THEN TRY_CAST(raw_time[:19] AS TIMESTAMP) - INTERVAL 3 HOUR END AS datahora,
  item ->> '$.cidade' AS cidade, TRY_CAST(item ->> '$.id_sensor' AS INT) AS id_sensor,
  TRY_CAST(item ->> '$.latitude' AS DOUBLE) AS latitude,
  TRY_CAST(item ->> '$.longitude' AS DOUBLE) AS longitude, item ->> '$.nome' AS nome,
  TRY_CAST(item ->> '$.offset' AS DOUBLE) AS sensor_offset,
  TRY_CAST(item ->> '$.qualificacao' AS INT) AS qualificacao, item ->> '$.uf' AS uf,
  TRY_CAST(item ->> '$.valor' AS DOUBLE) AS valor,
  CAST(landed_at - INTERVAL 3 HOUR AS DATE) - CAST(datahora AS DATE) AS age
FROM (
  SELECT seq, landed_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
  FROM (
    SELECT seq, landed_at,
      if(json_type(document) = 'OBJECT', [document], json_extract(document, '$[*]')) AS items
    FROM json_responses
  )
)
