-- The stored centres whose coordinates are all finite.
SELECT model_name, cluster_no, [z_recency, z_frequency, z_monetary] AS centre
FROM cluster_centres
WHERE isfinite(z_recency) AND isfinite(z_frequency) AND isfinite(z_monetary)
