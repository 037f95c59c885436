-- Weekly totals of the feed's new sales, by the segments of the history.
-- uses: clean_transactions, customer_segments, stream_clean_lines
SELECT date_trunc('week', invoice_ts)::DATE AS week_start, coalesce(segment, 'New') AS segment,
       count(*) AS lines, count(DISTINCT customer_id) AS customers,
       sum(line_total)::DOUBLE AS revenue
FROM stream_clean_lines
LEFT JOIN customer_segments USING (customer_id)
WHERE invoice_ts > (SELECT coalesce(max(invoice_ts), '-infinity') FROM clean_transactions)
GROUP BY 1, 2
