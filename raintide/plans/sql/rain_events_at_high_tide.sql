-- uses: event_readings, loaded_tide as tide, hourly_tide
WITH spells AS (
  SELECT min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
    max(am) AS peak_am
  FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS spell
    FROM hourly_tide
    WHERE am >= 2
  )
  GROUP BY spell
), spans AS (
  SELECT *, max(datahora) OVER (PARTITION BY codestacao, start_at) AS event_end FROM event_readings
)
SELECT codestacao, start_at AS event_start, event_end, spell_start, spell_end, peak_am,
  CAST(sum(if(datahora >= spell_start AND datahora < spell_end, mm, 0)) AS DOUBLE) AS overlap_mm,
  CAST(sum(mm) AS DOUBLE) AS event_mm
FROM spans JOIN spells ON start_at < spell_end AND event_end >= spell_start
GROUP BY ALL
