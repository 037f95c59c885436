-- Customers' features at the end of every month with sales, with that month as their peer group.
-- uses: clean_transactions
SELECT strftime(snapshot - INTERVAL 1 MONTH, '%Y-%m') AS peers, customer_id,
       (epoch_us(snapshot) - epoch_us(max(invoice_ts))) // 86400000000 AS recency,
       count(DISTINCT invoice) AS frequency,
       round_even(sum(line_total)::DOUBLE * 100, 0) / 100 AS monetary
FROM clean_transactions
JOIN (
    SELECT DISTINCT date_trunc('month', invoice_ts) + INTERVAL 1 MONTH AS snapshot
    FROM clean_transactions
) ON invoice_ts < snapshot
GROUP BY snapshot, customer_id
