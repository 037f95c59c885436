-- Each segment's customers in pages of 500.
-- uses: customer_segments
SELECT customer_id, segment, earlier // 500 + 1 AS page_no, (earlier % 500 + 1)::INT AS place,
       recency, frequency, monetary
FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY customer_id) - 1 AS earlier
    FROM customer_segments
)
