-- Cancellations in the feed with the sales they undo within 30 days.
-- uses: stream_clean_lines
SELECT DISTINCT customer_id, sale.invoice AS sale_invoice, stock_code, sale.invoice_ts AS sold_at,
       undo.invoice_ts AS cancelled_at,
       (epoch_us(undo.invoice_ts) - epoch_us(sale.invoice_ts)) // 3600000000 AS hours_after
FROM stream_clean_lines AS sale
JOIN invoice_feed AS undo USING (customer_id, stock_code)
WHERE starts_with(undo.invoice, 'C') AND sale.invoice = 'INV' || undo.invoice[2:]
  AND undo.invoice_ts BETWEEN sale.invoice_ts AND sale.invoice_ts + INTERVAL 720 HOUR
