-- The customers who are not known to have been idle for over a year.
-- uses: customer_rfm
SELECT * FROM customer_rfm WHERE recency IS NULL OR recency <= 365
