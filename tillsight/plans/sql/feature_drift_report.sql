-- The population stability index of each measure, over bins at the history's deciles.
-- uses: customer_rfm, upsert_customer_rfm
WITH measured AS (
    SELECT earlier, unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([recency::DOUBLE, frequency::DOUBLE, monetary]) AS amount
    FROM (SELECT true AS earlier, recency, frequency, monetary FROM customer_rfm
          UNION ALL SELECT false, recency, frequency, monetary FROM upsert_customer_rfm)
), deciles AS (
    SELECT measure,
           list_distinct([amounts[(i * len(amounts) + 9) // 10] FOR i IN range(1, 10)]) AS edges
    FROM (SELECT measure, list(amount ORDER BY amount) AS amounts
          FROM measured WHERE earlier AND amount IS NOT NULL GROUP BY measure)
), counted AS (
    SELECT measure,
           IF(amount IS NULL, 0, 1 + coalesce(len([e FOR e IN edges IF e < amount]), 0))::INT AS bin,
           count(*) FILTER (earlier) AS customers_before,
           count(*) FILTER (NOT earlier) AS customers_after,
           greatest(customers_before / (SELECT count(*) FROM customer_rfm), 0.0001) AS b,
           greatest(customers_after / (SELECT count(*) FROM upsert_customer_rfm), 0.0001) AS a
    FROM measured LEFT JOIN deciles USING (measure)
    WHERE EXISTS (FROM customer_rfm)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (a, b), (a - b) * ln(a / b) AS contribution,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY measure) AS psi
FROM counted
