-- Size, means, revenue and shares of each group of customers.
-- uses: summary_groups
SELECT *,
       round_even(
           total_revenue / nullif(sum(total_revenue::DECIMAL(38, 2)) OVER wholes, 0)::DOUBLE
               * 100 * 10,
           0
       ) / 10 AS revenue_share,
       round_even(customer_count / sum(customer_count) OVER wholes * 100 * 10, 0) / 10
           AS customer_share
FROM (
    SELECT whole, part, count(*) AS customer_count,
           round_even(sum(recency) / count(recency) * 100, 0) / 100 AS avg_recency,
           round_even(sum(frequency) / count(*) * 100, 0) / 100 AS avg_frequency,
           round_even(sum(monetary::DECIMAL(38, 2))::DOUBLE / count(*) * 100, 0) / 100
               AS avg_monetary,
           sum(monetary::DECIMAL(38, 2))::DOUBLE AS total_revenue,
           round_even(sum(aov::DECIMAL(38, 2))::DOUBLE / count(aov) * 100, 0) / 100 AS avg_aov
    FROM summary_groups
    GROUP BY whole, part
)
WINDOW wholes AS (PARTITION BY whole)
