-- uses: feed_readings
SELECT * EXCLUDE (age) FROM feed_readings
