-- Customers and revenue per segment in the accepted CSV records.
-- uses: summary = segment_summary(invoice_lines = ingest_invoice_csv)
SELECT * FROM summary
