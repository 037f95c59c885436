-- The three descriptions on which each at-risk customer spent most.
-- uses: lines_with_segment
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, description)::INT
           AS place,
       description, sum(line_total)::DOUBLE AS spend, max(invoice_ts) AS last_bought
FROM lines_with_segment
WHERE segment = 'At-Risk' AND description IS NOT NULL
GROUP BY customer_id, description
QUALIFY place <= 3
