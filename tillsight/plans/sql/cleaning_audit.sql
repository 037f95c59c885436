-- Raw lines by the rule that dropped them, and a profile of the clean ones.
-- uses: judged_lines
SELECT count(*) AS raw_rows,
       count(DISTINCT customer_id) AS raw_customers,
       count(*) FILTER (reason = 'missing_customer') AS dropped_missing_cid,
       count(*) FILTER (reason = 'cancellation') AS dropped_cancellations,
       count(*) FILTER (reason = 'bad_quantity_or_price') AS dropped_bad_qty_price,
       count(*) FILTER (reason = 'duplicate') AS dropped_duplicates,
       count(*) FILTER (reason IS NULL) AS clean_rows,
       count(DISTINCT customer_id) FILTER (reason IS NULL) AS clean_customers,
       strftime(min(invoice_ts) FILTER (reason IS NULL), '%Y-%m-%d') AS date_min,
       strftime(max(invoice_ts) FILTER (reason IS NULL), '%Y-%m-%d') AS date_max,
       round_even(
           coalesce(sum(quantity::DECIMAL(19, 0) * price) FILTER (reason IS NULL), 0)::DOUBLE * 100,
           0
       ) / 100 AS total_revenue,
       count(DISTINCT country) FILTER (reason IS NULL) AS countries
FROM judged_lines
