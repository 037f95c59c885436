-- The active customers, segmented among themselves, with their number of lines.
-- uses: clean_transactions
-- uses: resegmented = customer_segments(customer_rfm = active_customers)
SELECT *
FROM resegmented
JOIN (SELECT customer_id, count(*) AS stored_lines FROM clean_transactions GROUP BY ALL)
    USING (customer_id)
