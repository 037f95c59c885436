-- Raw lines with the reason why cleaning drops them; null for those that stay.
-- uses: priced_lines
SELECT *, coalesce(failed_rule, CASE WHEN copy_no > 1 THEN 'duplicate' END) AS reason
FROM (
    SELECT *, row_number() OVER copies AS copy_no, first(row_seq) OVER copies AS first_row_seq
    FROM priced_lines
    WINDOW copies AS (
        PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
                     country
        ORDER BY row_seq
    )
)
