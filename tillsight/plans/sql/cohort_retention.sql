-- Activity of each first-purchase month's customers in later months.
-- uses: clean_transactions
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INT AS months_since,
       max(count(DISTINCT customer_id)) OVER (PARTITION BY cohort) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(line_total)::DOUBLE AS revenue
FROM (
    SELECT *, date_trunc('month', invoice_ts) AS month,
           date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id)) AS cohort
    FROM clean_transactions
    WHERE invoice_ts IS NOT NULL
)
GROUP BY cohort, month
