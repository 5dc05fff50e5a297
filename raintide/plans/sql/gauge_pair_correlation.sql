-- uses: hourly_rain, gauge_distances
SELECT g.codestacao AS gauge_a, neighbour AS gauge_b, km AS distance_km, count(*) AS n_hours,
  if(min(a.mm) < max(a.mm) AND min(b.mm) < max(b.mm), corr(a.mm, b.mm), NULL) AS correlation
FROM gauge_distances g
JOIN hourly_rain a ON a.codestacao = g.codestacao
JOIN hourly_rain b ON b.codestacao = neighbour AND b.hour_start = a.hour_start
WHERE km <= 10 AND g.codestacao < neighbour
GROUP BY ALL
HAVING count(*) >= 24
