-- uses: dated_files
WITH numbered AS (
  SELECT file_name, file_date, is_daily, unnest(lines) AS line,
    generate_subscripts(lines, 1) AS line_no
  FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM dated_files)
), split AS (
  SELECT *, [
    nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
  ] AS fields
  FROM numbered
  WHERE line <> ''
), bound AS (
  SELECT *, first_value(fields) OVER file AS header
  FROM split
  WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
  QUALIFY row_number() OVER file > 1
), numeric AS (
  SELECT *, [
    if(isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL) FOR field IN fields
  ] AS numbers
  FROM bound
)
SELECT file_name, line_no, file_date, is_daily,
  list_has_all(header, ['nome', 'datahora', 'valor']) AS has_columns,
  len(fields) > len(header) AS overlong,
  fields[list_position(header, 'codestacao')] AS codestacao,
  fields[list_position(header, 'datahora')] AS raw_time,
  CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
    THEN TRY_CAST(raw_time AS TIMESTAMP) END AS datahora,
  fields[list_position(header, 'cidade')] AS cidade,
  TRY_CAST(numbers[list_position(header, 'id_sensor')] AS INT) AS id_sensor,
  numbers[list_position(header, 'latitude')] AS latitude,
  numbers[list_position(header, 'longitude')] AS longitude,
  fields[list_position(header, 'nome')] AS nome,
  numbers[list_position(header, 'offset')] AS sensor_offset,
  TRY_CAST(numbers[list_position(header, 'qualificacao')] AS INT) AS qualificacao,
  fields[list_position(header, 'uf')] AS uf,
  numbers[list_position(header, 'valor')] AS valor,
  (raw_time IS NOT NULL AND datahora IS NULL)
    OR (fields[list_position(header, 'valor')] IS NOT NULL AND valor IS NULL) AS bad_cell
FROM numeric
