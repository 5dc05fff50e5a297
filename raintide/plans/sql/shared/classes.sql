SELECT rank, label, CAST(above AS DOUBLE) AS above, CAST(up_to AS DOUBLE) AS up_to, colour
FROM (VALUES
  (1, 'Baixo', '-inf', '30', '#4CAF50'),
  (2, 'Moderado', '30', '50', '#FFC107'),
  (3, 'Moderado Alto', '50', '100', '#FFA500'),
  (4, 'Alto', '100', 'inf', '#D32F2F')
) AS bands(rank, label, above, up_to, colour)
