-- Features and segments at the end of each month.
-- uses: monthly_segments = segmented_groups(threshold_groups = month_groups)
SELECT peers AS month, customer_id, recency, frequency, monetary, segment FROM monthly_segments
