-- Revenue by calendar month.
-- uses: clean_transactions
SELECT strftime(invoice_ts, '%Y-%m') AS month, sum(line_total)::DOUBLE AS revenue
FROM clean_transactions
GROUP BY ALL
