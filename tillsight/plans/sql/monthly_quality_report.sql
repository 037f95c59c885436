-- The audit's row counts by month and country.
-- uses: judged_lines
SELECT strftime(invoice_ts, '%Y-%m') AS month,
       country,
       count(*) AS raw_rows,
       count(*) FILTER (reason = 'missing_customer') AS dropped_missing_cid,
       count(*) FILTER (reason = 'cancellation') AS dropped_cancellations,
       count(*) FILTER (reason = 'bad_quantity_or_price') AS dropped_bad_qty_price,
       count(*) FILTER (reason = 'duplicate') AS dropped_duplicates,
       count(*) FILTER (reason IS NULL) AS clean_rows,
       count(reason) / count(*) AS drop_rate
FROM judged_lines
GROUP BY ALL
