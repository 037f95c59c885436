-- Rank by spend, with the share of customers and revenue down to that rank.
-- uses: customer_rfm
SELECT customer_id, monetary,
       rank() OVER richer AS spend_rank,
       cume_dist() OVER richer AS customer_fraction,
       sum(monetary) OVER richer / nullif(sum(monetary) OVER (), 0) AS revenue_fraction
FROM customer_rfm
WINDOW richer AS (ORDER BY monetary DESC)
