-- Customers with those of the same home country as peers.
-- uses: customer_rfm
SELECT *, country AS peers FROM customer_rfm
