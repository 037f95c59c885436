-- Sales per code against the price list.
-- uses: clean_transactions
SELECT stock_code, count(listed) > 0 AS in_catalog, count(row_seq) AS lines,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue,
       CASE WHEN max(list_price) > 0 THEN count(*) FILTER (price < list_price * 0.9) END
           AS below_list,
       CASE WHEN max(list_price) > 0 THEN count(*) FILTER (price > list_price * 1.1) END
           AS above_list
FROM clean_transactions
FULL JOIN (
    SELECT stock_code, true AS listed,
           TRY_CAST(list_price::VARCHAR AS DECIMAL(18, 4))::DECIMAL(30, 4) AS list_price
    FROM product_catalog
) USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
