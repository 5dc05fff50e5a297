-- uses: scoped_feed
SELECT * EXCLUDE (age) FROM scoped_feed
