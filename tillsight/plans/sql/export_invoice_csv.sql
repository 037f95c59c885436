-- The history as it reads back from CSV, where empty texts and NaN prices become null.
SELECT nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity, invoice_ts,
       if(isnan(price), NULL, price) AS price, customer_id, nullif(country, '') AS country
FROM invoice_lines
