-- uses: tide_lines
-- Every data line twice: as the strict reader sees it and as the tolerant one does.
WITH kept AS (
  SELECT *, strict OR contains(first_value(line_text) OVER file, ';') AS by_semicolon
  FROM (SELECT *, unnest([true, false]) AS strict FROM tide_lines)
  WHERE NOT is_blank AND (strict OR NOT is_marker)
  WINDOW file AS (PARTITION BY file_name, strict ORDER BY line_no)
), split AS (
  SELECT *, [
    nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN if(
      by_semicolon,
      regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"|[^;]*)', 1),
      regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1))
  ] AS fields
  FROM kept
), bound AS (
  SELECT *, first_value(fields) OVER file AS header
  FROM split
  WINDOW file AS (PARTITION BY file_name, strict ORDER BY line_no)
  QUALIFY row_number() OVER file > 1
)
SELECT file_name, line_no, strict,
  coalesce(list_position(header, 'Hora_Exata'), list_position(header, 'datahora')) AS time_at,
  coalesce(list_position(header, 'Altura_m'), if(strict, NULL, list_position(header, 'altura')),
    list_position(header, 'AM')) AS height_at,
  time_at IS NOT NULL AND height_at IS NOT NULL AND len(fields) <= len(header) AS fits,
  fields[time_at] AS raw_time, fields[height_at] AS height,
  if(strict, raw_time, split_part(raw_time, ';', 1)) AS cut_time,
  CASE WHEN regexp_full_match(cut_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
    THEN TRY_CAST(cut_time AS TIMESTAMP) END AS datahora,
  CASE WHEN regexp_full_match(height, '[+-]?[0-9.,]+')
    THEN TRY_CAST(replace(height, ',', '.') AS DOUBLE) END AS am
FROM bound
