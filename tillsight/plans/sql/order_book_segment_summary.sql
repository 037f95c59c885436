-- Customers and revenue per segment in the order book.
-- uses: summary = segment_summary(invoice_lines = order_book_lines)
SELECT * FROM summary
