-- Each customer's spend in every month beside their spend in the month before.
-- uses: clean_transactions
WITH spend AS (
    SELECT customer_id, date_trunc('month', invoice_ts) AS month, sum(line_total) AS spent
    FROM clean_transactions
    WHERE invoice_ts IS NOT NULL
    GROUP BY ALL
), carried AS (
    SELECT customer_id, month + INTERVAL 1 MONTH AS month, spent AS earlier FROM spend
), compared AS (
    SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM spend FULL JOIN carried USING (customer_id, month)
    WHERE month <= (SELECT max(month) FROM spend)
)
SELECT strftime(month, '%Y-%m') AS month,
       CASE WHEN is_first THEN 'new'
            WHEN earlier IS NULL THEN 'returned'
            WHEN spent IS NULL THEN 'lapsed'
            WHEN spent > earlier THEN 'grew'
            WHEN spent < earlier THEN 'shrank'
            ELSE 'steady'
       END AS movement,
       count(*) AS customers,
       coalesce(sum(earlier), 0)::DOUBLE AS revenue_before,
       coalesce(sum(spent), 0)::DOUBLE AS revenue,
       (coalesce(sum(spent), 0) - coalesce(sum(earlier), 0))::DOUBLE AS revenue_change
FROM compared
GROUP BY 1, 2
