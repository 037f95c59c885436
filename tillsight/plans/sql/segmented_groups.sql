-- The segment rules within each group of peers. Spend is ranked in whole cents, where
-- interpolation has no rounding error.
-- uses: threshold_groups
SELECT *,
       CASE WHEN recency <= r[2] AND frequency >= f[3] AND cents >= m[3] THEN 'Champions'
            WHEN recency <= r[2] AND frequency >= f[2] THEN 'Loyal Customers'
            WHEN recency <= r[2] THEN 'Promising'
            WHEN recency > r[2] AND frequency < f[2] THEN 'Hibernating'
            WHEN recency > r[2] AND cents >= m[2] THEN 'At-Risk'
            ELSE 'Needs Attention'
       END AS segment
FROM (
    SELECT *,
           quantile_cont(recency::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY peers) AS r,
           quantile_cont(frequency::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY peers) AS f,
           quantile_cont(cents, [0.25, 0.5, 0.75]) OVER (PARTITION BY peers) AS m
    FROM (SELECT *, round(monetary * 100) AS cents FROM threshold_groups)
)
