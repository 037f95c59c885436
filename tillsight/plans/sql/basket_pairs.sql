-- Pairs of codes that share at least two baskets.
-- uses: clean_transactions
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS code_baskets
    FROM (SELECT DISTINCT customer_id, invoice, stock_code FROM clean_transactions)
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets,
       a.code_baskets AS baskets_a, b.code_baskets AS baskets_b,
       count(*) / a.code_baskets AS confidence_a, count(*) / b.code_baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT (customer_id, invoice)) FROM items)
           / (a.code_baskets * b.code_baskets) AS lift
FROM items AS a
JOIN items AS b USING (customer_id, invoice)
WHERE a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.code_baskets, b.code_baskets
HAVING count(*) >= 2
