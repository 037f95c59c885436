-- Interpolated quartiles of the three measures.
-- uses: customer_rfm
SELECT measure, count(value) AS customers, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM (VALUES ('recency'), ('frequency'), ('monetary')) AS measures(measure)
LEFT JOIN (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([recency::DOUBLE, frequency::DOUBLE, monetary]) AS value
    FROM customer_rfm
) USING (measure)
GROUP BY measure
