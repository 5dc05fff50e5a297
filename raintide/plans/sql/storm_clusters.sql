-- uses: hourly_rain, gauge_distances
WITH RECURSIVE cells AS (
  SELECT row_number() OVER (ORDER BY hour_start, codestacao) AS id, codestacao, hour_start, mm
  FROM hourly_rain JOIN gauges USING (codestacao)
  WHERE mm >= 5 AND latitude IS NOT NULL AND longitude IS NOT NULL
), close AS (
  SELECT codestacao, neighbour FROM gauge_distances WHERE km <= 10
  UNION ALL
  SELECT codestacao, codestacao FROM gauges
), touches AS MATERIALIZED (
  SELECT a.id, b.id AS other
  FROM (SELECT *, hour_start + to_hours(unnest([-1, 0, 1])) AS near_hour FROM cells) a
  JOIN close USING (codestacao)
  JOIN cells b ON b.codestacao = neighbour AND b.hour_start = near_hour
), reach(id, origin) AS (
  SELECT id, id FROM touches GROUP BY id HAVING min(other) = id
  UNION
  SELECT other, origin FROM reach JOIN touches USING (id) WHERE origin < other
)
SELECT min(hour_start) AS first_hour, arg_min(codestacao, id) AS first_gauge,
  max(hour_start) AS last_hour, count(*) AS n_cells, count(DISTINCT codestacao) AS n_gauges,
  CAST(sum(mm) AS DOUBLE) AS total_mm, CAST(max(mm) AS DOUBLE) AS peak_mm
FROM cells JOIN (SELECT id, min(origin) AS storm FROM reach GROUP BY id) USING (id)
GROUP BY storm
