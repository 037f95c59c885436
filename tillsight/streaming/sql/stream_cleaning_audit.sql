-- The cleaning audit of the whole feed.
-- uses: feed_audit = cleaning_audit(invoice_lines = feed_lines)
SELECT * FROM feed_audit
