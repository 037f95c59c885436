-- Clean lines with their customer's segment.
-- uses: clean_transactions, customer_segments
SELECT l.*, segment FROM clean_transactions AS l JOIN customer_segments USING (customer_id)
