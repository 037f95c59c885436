-- Moves between segments from each listed month to the next.
-- uses: segment_history
SELECT month, from_segment, segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month, from_segment) AS share
FROM (
    SELECT *, coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY month), 'New')
                  AS from_segment
    FROM segment_history
)
GROUP BY month, from_segment, segment
