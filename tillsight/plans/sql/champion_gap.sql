-- What loyal customers lack of the upper quartiles.
-- uses: segmented_groups
SELECT customer_id, frequency, monetary,
       greatest(ceil(f[3] - frequency), 0)::BIGINT AS orders_needed,
       greatest(m[3] - cents, 0) / 100 AS spend_needed
FROM segmented_groups
WHERE segment = 'Loyal Customers'
