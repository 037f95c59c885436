-- Raw lines with the price as a decimal, and the first single-line rule that each one fails.
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN starts_with(invoice, 'C') THEN 'cancellation'
            WHEN NOT coalesce(quantity > 0 AND price > 0, false) THEN 'bad_quantity_or_price'
       END AS failed_rule
FROM (SELECT * REPLACE (TRY_CAST(price::VARCHAR AS DECIMAL(18, 4)) AS price) FROM invoice_lines)
