-- Unbroken runs of listed months in one segment.
-- uses: segment_history
SELECT customer_id, min(month) AS valid_from, last(next_month ORDER BY month) AS valid_to, segment,
       count(*)::INT AS months
FROM (
    SELECT *, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS next_month,
           row_number() OVER (PARTITION BY customer_id ORDER BY month)
               - row_number() OVER (PARTITION BY customer_id, segment ORDER BY month) AS run
    FROM segment_history
)
GROUP BY customer_id, segment, run
