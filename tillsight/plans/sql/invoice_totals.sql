-- One row per customer and invoice.
-- uses: clean_transactions
SELECT customer_id, invoice, min(invoice_ts) AS ordered_at, count(*) AS lines,
       count(DISTINCT stock_code) AS products, TRY_CAST(sum(quantity) AS BIGINT) AS units,
       sum(line_total)::DOUBLE AS revenue,
       count(*) OVER (PARTITION BY invoice) > 1 AS number_shared
FROM clean_transactions
WHERE invoice IS NOT NULL
GROUP BY customer_id, invoice
