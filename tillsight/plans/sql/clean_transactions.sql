-- The lines that pass all cleaning rules.
-- uses: judged_lines
SELECT row_seq, invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       (quantity::DECIMAL(19, 0) * price)::DECIMAL(38, 4) AS line_total
FROM judged_lines
WHERE reason IS NULL
