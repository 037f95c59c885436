-- Features and segments from the feed alone.
-- uses: feed_customers = customer_segments(invoice_lines = feed_lines)
SELECT * FROM feed_customers
