-- The feature table recomputed over history and feed.
-- uses: merge_feed_lines
-- uses: updated = customer_rfm(invoice_lines = history_and_feed)
SELECT *
FROM updated
JOIN (
    SELECT customer_id,
           CASE WHEN bool_and(source = 'feed') THEN 'inserted'
                WHEN bool_and(source = 'history') THEN 'kept'
                ELSE 'updated'
           END AS status
    FROM merge_feed_lines
    GROUP BY customer_id
) USING (customer_id)
