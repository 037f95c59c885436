-- Segments by the thresholds of the home country, beside the overall ones.
-- uses: customer_segments
-- uses: local_segments = segmented_groups(threshold_groups = country_groups)
SELECT customer_id, l.country, count(*) OVER (PARTITION BY l.country) AS country_customers,
       l.segment AS local_segment, o.segment AS overall_segment
FROM local_segments AS l
JOIN customer_segments AS o USING (customer_id)
