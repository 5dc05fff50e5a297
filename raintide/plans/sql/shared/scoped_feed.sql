-- uses: feed_readings
SELECT * FROM feed_readings
WHERE uf = 'PE' AND id_sensor = 10 AND codestacao IN (SELECT codestacao FROM gauges WHERE polled)
