-- The distinct clean lines of the feed.
-- uses: clean_feed = clean_transactions(invoice_lines = feed_lines)
SELECT * EXCLUDE (row_seq) FROM clean_feed
