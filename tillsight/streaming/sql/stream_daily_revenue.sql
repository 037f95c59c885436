-- Daily revenue per country, split by whether a line first arrived within a week.
-- uses: priced_feed = priced_lines(invoice_lines = feed_lines)
SELECT invoice_ts::DATE AS sale_date, country,
       count(*) FILTER (NOT late) AS lines,
       coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS revenue,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue
FROM (
    SELECT invoice_ts, country, quantity::DECIMAL(19, 0) * price AS amount,
           min(arrived_at) > invoice_ts + INTERVAL 168 HOUR AS late
    FROM priced_feed
    WHERE failed_rule IS NULL AND invoice_ts IS NOT NULL
    GROUP BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
)
GROUP BY ALL
