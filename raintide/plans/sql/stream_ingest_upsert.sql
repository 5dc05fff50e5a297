-- uses: accepted_feed
SELECT * FROM accepted_feed
