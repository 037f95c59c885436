-- The customers whose thresholds are taken together: here all of them.
-- uses: customer_rfm
SELECT *, 'everyone' AS peers FROM customer_rfm
