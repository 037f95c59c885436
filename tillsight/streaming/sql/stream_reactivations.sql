-- The first purchase after the history of each lapsed customer.
-- uses: lines_with_segment, stream_clean_lines
SELECT customer_id, segment, min(invoice_ts) AS returned_at,
       (epoch_us(min(invoice_ts)) - epoch_us(last_seen)) // 86400000000 AS days_away
FROM stream_clean_lines
JOIN (
    SELECT customer_id, segment, max(invoice_ts) AS last_seen
    FROM lines_with_segment
    WHERE segment IN ('At-Risk', 'Hibernating', 'Needs Attention') AND invoice_ts IS NOT NULL
    GROUP BY ALL
) USING (customer_id)
WHERE invoice_ts > (SELECT max(invoice_ts) FROM lines_with_segment)
GROUP BY customer_id, segment, last_seen
