-- The groups that a summary describes, and the whole that their shares refer to.
-- uses: customer_segments
SELECT *, 'everyone' AS whole, segment AS part FROM customer_segments
