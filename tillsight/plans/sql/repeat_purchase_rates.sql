-- How soon each cohort's customers placed a second order.
-- uses: clean_transactions
WITH purchases AS (
    SELECT customer_id, min(invoice_ts) AS ordered_at
    FROM clean_transactions
    WHERE invoice IS NOT NULL AND invoice_ts IS NOT NULL
    GROUP BY customer_id, invoice
), gaps AS (
    SELECT times[1] AS first_order, (epoch_us(times[2]) - epoch_us(times[1])) // 86400000000 AS gap
    FROM (SELECT list(ordered_at ORDER BY ordered_at) AS times FROM purchases GROUP BY customer_id)
)
SELECT strftime(first_order, '%Y-%m') AS cohort_month, count(*) AS customers,
       count(gap) AS repeaters, count(*) FILTER (gap <= 30) AS within_30,
       count(*) FILTER (gap <= 60) AS within_60, count(*) FILTER (gap <= 90) AS within_90,
       median(gap::DOUBLE) AS median_gap
FROM gaps
GROUP BY ALL
