-- The customers whose segment differs once the feed is included.
-- uses: customer_segments, merge_feed_lines
-- uses: refreshed = customer_segments(invoice_lines = history_and_feed)
SELECT customer_id, earlier.segment AS old_segment, refreshed.segment AS new_segment, added_lines
FROM refreshed
LEFT JOIN customer_segments AS earlier USING (customer_id)
JOIN (SELECT customer_id, count(batch_no) AS added_lines FROM merge_feed_lines GROUP BY ALL)
    USING (customer_id)
WHERE earlier.segment IS DISTINCT FROM refreshed.segment
