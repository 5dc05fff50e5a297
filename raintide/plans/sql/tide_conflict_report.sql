-- uses: tide_lines
WITH blocks AS (
  SELECT file_name, line_no AS block_line, lead(line_no) OVER file AS divider,
    lead(line_no, 2) OVER file AS closing
  FROM tide_lines
  WHERE is_marker
  WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
  QUALIFY line_text[:4] = '<<<<' AND lead(line_text[:4]) OVER file = '===='
    AND lead(line_text[:4], 2) OVER file = '>>>>'
), sides AS (
  SELECT file_name, block_line, line_no, line_no < divider AS ours,
    date_trunc('hour', TRY_CAST(split_part(line_text, ';', 1) AS TIMESTAMP)) AS hour_start,
    trim(split_part(line_text, ';', 2), '"') AS height,
    CASE WHEN regexp_full_match(height, '[+-]?[0-9.,]+')
      THEN TRY_CAST(replace(height, ',', '.') AS DOUBLE) END AS am
  FROM blocks JOIN tide_lines USING (file_name)
  WHERE line_no BETWEEN block_line AND closing
    AND regexp_matches(line_text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(;|$)')
)
SELECT file_name, block_line, hour_start, arg_max_null(am, line_no) FILTER (ours) AS am_ours,
  arg_max_null(am, line_no) FILTER (NOT ours) AS am_theirs,
  CASE
    WHEN bool_and(ours) THEN 'ours_only'
    WHEN NOT bool_or(ours) THEN 'theirs_only'
    WHEN am_ours IS NOT DISTINCT FROM am_theirs THEN 'same'
    ELSE 'different'
  END AS status
FROM sides
WHERE hour_start IS NOT NULL
GROUP BY 1, 2, 3
