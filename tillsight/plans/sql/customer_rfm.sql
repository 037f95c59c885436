-- The customer feature table.
-- uses: clean_transactions
SELECT customer_id,
       (epoch_us((SELECT max(invoice_ts) FROM clean_transactions)) - epoch_us(max(invoice_ts)))
           // 86400000000 + 1 AS recency,
       count(DISTINCT invoice) AS frequency,
       round_even(sum(line_total)::DOUBLE * 100, 0) / 100 AS monetary,
       round_even(sum(line_total)::DOUBLE / nullif(frequency, 0) * 100, 0) / 100 AS aov,
       (epoch_us(max(invoice_ts)) - epoch_us(min(invoice_ts))) // 86400000000 AS purchase_span,
       first(country ORDER BY row_seq) FILTER (country IS NOT NULL) AS country
FROM clean_transactions
GROUP BY customer_id
