-- uses: json_responses
SELECT seq, codestacao,
  CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
    WHEN document IS NULL OR json_type(document) NOT IN ('ARRAY', 'OBJECT') THEN 'unparseable'
    WHEN CAST(json(document) AS VARCHAR) IN ('[]', '{}') THEN 'empty'
    WHEN contains(document ->> '$.Info', 'Nenhum resultado foi encontrado') THEN 'no_result'
    WHEN (document ->> '$.Info') IS NOT NULL THEN 'notice'
    ELSE 'readings'
  END AS outcome,
  CAST(if(outcome = 'readings', greatest(json_array_length(document), 1), 0) AS INT) AS n_items
FROM json_responses
