-- uses: classes
-- Needs drawn: scored hours with their tide_no.
SELECT data, hora_ref, nomeestacao, lang,
  CAST(row_number() OVER (diagram ORDER BY hora_ref, tide_no) AS INT) AS step, vp, am,
  coalesce(colour, 'black') AS colour, greatest(110, 1.2 * max(vp) OVER diagram) AS lim_x,
  CAST(5 AS DOUBLE) AS lim_y,
  if(lang = 'pt',
    'Diagrama de Risco: ' || nomeestacao || ' - ' || strftime(CAST(data AS DATE), '%d/%m/%Y'),
    'Risk Diagram: ' || nomeestacao || ' - ' || data) AS title,
  printf(
    if(lang = 'pt',
      '<b>Hora:</b> %s<br><b>Risco:</b> %s<br><b>VP:</b> %.2f<br><b>AM:</b> %.2f',
      '<b>Time:</b> %s<br><b>Risk:</b> %s<br><b>RVI:</b> %.2f<br><b>THI:</b> %.2f'),
    hora_ref, coalesce(classificacao_risco, 'nan'), coalesce(vp, 'nan'), coalesce(am, 'nan')
  ) AS label
FROM (SELECT *, unnest(['pt', 'en']) AS lang FROM drawn)
LEFT JOIN classes ON classes.label = classificacao_risco
WINDOW diagram AS (PARTITION BY data, nomeestacao, lang)
