-- uses: gauge_distances
SELECT codestacao,
  CAST(row_number() OVER (PARTITION BY codestacao ORDER BY distance_m, neighbour) AS INT)
    AS rank_no,
  neighbour, distance_m
FROM (SELECT *, CAST(round(km * 1000) AS BIGINT) AS distance_m FROM gauge_distances)
WHERE distance_m <= 25000
QUALIFY rank_no <= 5
