-- Each cancellation with the latest sale of the same customer and product up to its time.
-- uses: judged_lines, clean_transactions
SELECT c.row_seq, c.customer_id, c.stock_code, s.row_seq AS sale_row_seq, s.invoice AS sale_invoice,
       (epoch_us(c.invoice_ts) - epoch_us(s.invoice_ts)) // 86400000000 AS days_after
FROM judged_lines AS c
LEFT JOIN clean_transactions AS s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
   AND s.invoice_ts <= c.invoice_ts
WHERE c.reason = 'cancellation' AND c.copy_no = 1
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY s.invoice_ts DESC, s.row_seq) = 1
