SELECT a.codestacao, b.codestacao AS neighbour,
  2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
FROM gauges a
JOIN gauges b
  ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25 AND a.codestacao <> b.codestacao
