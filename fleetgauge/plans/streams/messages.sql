-- Each message of the feed, once.
SELECT DISTINCT * FROM reading_feed
