-- Spend before and after credits.
-- uses: judged_lines
SELECT customer_id,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::DECIMAL(38, 4) AS gross_spend,
       coalesce(sum(amount) FILTER (reason IS NOT NULL), 0)::DECIMAL(38, 4) AS credited,
       gross_spend - credited AS net_spend,
       count(reason) AS credit_lines
FROM (SELECT *, abs(quantity::DECIMAL(19, 0)) * price AS amount FROM judged_lines)
WHERE reason IS NULL OR (reason = 'cancellation' AND copy_no = 1 AND quantity <> 0 AND price > 0)
GROUP BY customer_id
