-- Monthly revenue without and with the feed.
-- uses: merge_feed_lines
SELECT strftime(invoice_ts, '%Y-%m') AS month,
       coalesce(sum(line_total) FILTER (source = 'history'), 0)::DOUBLE AS revenue_before,
       sum(line_total)::DOUBLE AS revenue_after,
       count(*) FILTER (source = 'feed') AS added_lines,
       CASE added_lines WHEN count(*) THEN 'new' WHEN 0 THEN 'unchanged' ELSE 'restated' END
           AS status
FROM merge_feed_lines
GROUP BY 1
