-- The feature table with each customer's segment.
-- uses: segmented_groups
SELECT customer_id, recency, frequency, monetary, aov, purchase_span, country, segment
FROM segmented_groups
