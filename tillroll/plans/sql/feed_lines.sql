-- Each line of the feed once.
SELECT DISTINCT ON (line_id) * FROM invoice_feed
