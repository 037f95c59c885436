-- The accepted CSV records.
-- uses: checked_csv_lines
SELECT record_id AS row_seq, file_name, invoice, stock_code, description, quantity, invoice_ts,
       price, customer_id, country
FROM checked_csv_lines
WHERE outcome = 'accepted'
