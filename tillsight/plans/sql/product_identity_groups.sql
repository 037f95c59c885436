-- Codes grouped by chains of shared names.
-- uses: clean_transactions
WITH RECURSIVE codes AS (
    SELECT stock_code, count(*) AS lines, sum(line_total) AS revenue
    FROM clean_transactions
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
), code_names AS (
    SELECT stock_code, description
    FROM clean_transactions JOIN codes USING (stock_code)
    WHERE trim(description, ' ') <> ''
    GROUP BY stock_code, description, lines
    HAVING count(*) * 10 >= lines
), reach(stock_code, reached) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT reach.stock_code, other.stock_code
    FROM reach
    JOIN code_names AS own ON own.stock_code = reach.reached
    JOIN code_names AS other ON other.description = own.description
)
SELECT reach.stock_code, min(reached) AS group_code, count(*) AS group_size,
       sum(revenue)::DOUBLE AS group_revenue
FROM reach JOIN codes ON codes.stock_code = reach.reached
GROUP BY reach.stock_code
