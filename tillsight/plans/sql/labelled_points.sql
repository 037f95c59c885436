-- Each customer's point under each stored model, with its nearest centre.
-- uses: scaled_features, usable_centres
SELECT model_name, customer_id, point, cluster_no AS cluster,
       list_distance(point, centre) AS distance
FROM (
    SELECT customer_id, [z_recency, z_frequency, z_monetary] AS point,
           unnest((SELECT list(usable_centres) FROM usable_centres), max_depth := 2)
    FROM scaled_features
)
QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY distance, cluster_no) = 1
