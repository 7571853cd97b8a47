-- Every landed label topic record.
SELECT * FROM label_feed
