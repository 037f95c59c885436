-- Customers and revenue per segment.
-- uses: group_summary
SELECT part AS segment, * EXCLUDE (whole, part) FROM group_summary
