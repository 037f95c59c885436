-- Order items as raw invoice lines.
SELECT row_number() OVER () AS row_seq,
       if(l_returnflag = 'R', 'C', '') || l_orderkey::VARCHAR AS invoice,
       l_partkey::VARCHAR AS stock_code, p_name AS description,
       TRY_CAST(trunc(l_quantity) AS BIGINT) AS quantity, o_orderdate AS invoice_ts,
       p_retailprice AS price, o_custkey AS customer_id, NULL::VARCHAR AS country
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN part ON p_partkey = l_partkey
